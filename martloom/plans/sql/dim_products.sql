-- uses: distinct_messages, purchase_rows, stg_ecom_order_items
-- Products with their newest catalogue entry and their sales.
WITH entries AS (
    SELECT payload ->> 'product_id' AS product_id, payload
    FROM distinct_messages
    WHERE raw_table = 'raw_ecom_products'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY message_time DESC, kafka_offset DESC, kafka_partition DESC
    )
)
SELECT
    product_id,
    CASE WHEN payload IS NULL THEN 'unknown' WHEN (payload ->> '__deleted') = 'true' THEN 'deleted' ELSE 'listed' END
        AS catalog_status,
    payload ->> 'name' AS name,
    try_cast(payload ->> 'price' AS DECIMAL(12, 2)) AS price,
    try_cast(payload ->> 'stock' AS INT) AS stock,
    count(DISTINCT order_id) AS purchases, count(DISTINCT buyer) AS buyers, ifnull(sum(quantity), 0)::BIGINT AS units,
    ifnull(sum(line_total), 0)::DECIMAL(18, 2) AS revenue, max(order_date) AS last_sold
FROM entries FULL JOIN (stg_ecom_order_items JOIN purchase_rows USING (order_id)) USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
