-- uses: purchase_rows, stg_crm_customers
-- Purchases with their customer and their place among the buyer's purchases.
SELECT
    *,
    (SELECT min(customer_id) FROM stg_crm_customers WHERE lower(email) = buyer) AS customer_id,
    CASE WHEN buyer IS NOT NULL THEN row_number() OVER in_turn END AS purchase_no,
    CASE WHEN buyer IS NOT NULL THEN (order_date - lag(order_date) OVER in_turn)::INTEGER END AS days_since_previous
FROM purchase_rows
WINDOW in_turn AS (PARTITION BY buyer ORDER BY order_date, order_id)
