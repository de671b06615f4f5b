-- uses: customer_full_history
-- The streamed history ends up as the rebuilt one.
SELECT * FROM customer_full_history
