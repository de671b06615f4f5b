-- Every raw order row, typed.
SELECT
    payload ->> 'order_id' AS order_id,
    payload ->> 'customer_email' AS customer_email,
    CASE WHEN json_type(payload, 'order_date') LIKE '%BIGINT' THEN DATE '1970-01-01' + (payload ->> 'order_date')::INTEGER
         ELSE try_strptime(payload ->> 'order_date', ['%Y-%m-%d', '%Y%m%d'])::DATE END AS order_date,
    payload ->> 'status' AS status,
    try_cast(payload ->> 'total_amount' AS DECIMAL(12,2)) AS total_amount,
    try_cast(payload ->> 'discount_amount' AS DECIMAL(12,2)) AS discount_amount,
    try_cast(payload ->> 'shipping_amount' AS DECIMAL(12,2)) AS shipping_amount,
    payload ->> 'payment_method' AS payment_method,
    payload ->> 'channel' AS channel,
    (payload ->> '__deleted') IS NOT DISTINCT FROM 'true' AS deleted,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_ecom_orders)
