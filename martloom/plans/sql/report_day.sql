-- The day as of which customers are scored.
SELECT DATE '2024-12-20'
