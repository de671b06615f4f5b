-- uses: stg_ecom_orders
-- Completed orders with an id, a date and an amount.
SELECT order_id, order_date, total_amount, channel, nullif(lower(customer_email), '') AS buyer
FROM stg_ecom_orders
WHERE status = 'completed' AND order_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
