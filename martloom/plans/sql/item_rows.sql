-- Every raw order line, typed.
SELECT
    payload ->> 'order_item_id' AS order_item_id,
    payload ->> 'order_id' AS order_id,
    payload ->> 'product_id' AS product_id,
    try_cast(payload ->> 'quantity' AS INT) AS quantity,
    try_cast(payload ->> 'unit_price' AS DECIMAL(12,2)) AS unit_price,
    try_cast(payload ->> 'discount' AS DECIMAL(6,4)) AS discount,
    (payload ->> '__deleted') IS NOT DISTINCT FROM 'true' AS deleted,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_ecom_order_items)
