-- uses: latest_customers
-- The current state of each customer.
SELECT * EXCLUDE (deleted) FROM latest_customers
