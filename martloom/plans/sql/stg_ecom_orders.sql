-- uses: latest_orders
-- The current state of each order.
SELECT * EXCLUDE (deleted) FROM latest_orders
