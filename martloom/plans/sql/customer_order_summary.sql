-- uses: stg_ecom_orders, stg_ecom_order_items
-- Lifetime figures of completed orders per customer email.
SELECT
    customer_email,
    count(order_id) AS total_orders,
    sum(total_amount)::DECIMAL(18, 2) AS lifetime_revenue,
    lifetime_revenue / count(total_amount) AS avg_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    (last_order_date - first_order_date)::INTEGER AS customer_lifespan_days,
    sum(len(products))::BIGINT AS total_items_purchased,
    sum(list_unique(products))::BIGINT AS total_unique_products,
    ifnull(string_agg(DISTINCT channel, ', ' ORDER BY channel), '') AS purchase_channels,
    ifnull(string_agg(DISTINCT payment_method, ', ' ORDER BY payment_method), '') AS payment_methods
FROM (
    SELECT *, (SELECT list(product_id) FROM stg_ecom_order_items line WHERE line.order_id = head.order_id) AS products
    FROM stg_ecom_orders head
    WHERE status = 'completed'
)
GROUP BY customer_email
