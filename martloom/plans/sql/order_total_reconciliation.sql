-- uses: stg_ecom_orders, stg_ecom_order_items
-- Each order's total against its lines.
SELECT
    order_id, total_amount, count(line.loaded_at) AS item_count, count(DISTINCT product_id) AS unique_products,
    sum(line_total)::DECIMAL(18, 2) AS items_total,
    (total_amount - items_total + ifnull(discount_amount, 0) - ifnull(shipping_amount, 0))::DECIMAL(18, 2) AS difference,
    CASE WHEN item_count = 0 THEN 'no_items' WHEN total_amount IS NULL OR bool_or(line_total IS NULL) THEN 'incomplete'
         WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM stg_ecom_orders LEFT JOIN stg_ecom_order_items line USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, total_amount, discount_amount, shipping_amount
