-- uses: fct_purchases, customer_full_history
-- Monthly revenue by the customer version in force at the end of the order's day.
SELECT
    date_trunc('month', order_date)::DATE AS order_month, segment, lifecycle_stage, count(*) AS purchases,
    sum(total_amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT p.customer_id) AS customers
FROM fct_purchases p
ASOF LEFT JOIN customer_full_history h ON p.customer_id = h.customer_id AND (order_date + 1)::TIMESTAMP > valid_from
GROUP BY ALL
