-- uses: fct_purchases, distinct_touches
-- Every purchase with every touch of its window, numbered in time; once with nulls if it has none.
SELECT
    order_id, p.customer_id, total_amount, campaign_id, responded_at,
    (order_date - responded_at::DATE)::INTEGER AS days_to_purchase,
    row_number() OVER (PARTITION BY order_id ORDER BY responded_at, campaign_id) AS touch_no,
    count(*) OVER (PARTITION BY order_id) AS touches
FROM fct_purchases p
LEFT JOIN distinct_touches t ON p.customer_id = t.customer_id AND order_date - responded_at::DATE BETWEEN 0 AND 30
