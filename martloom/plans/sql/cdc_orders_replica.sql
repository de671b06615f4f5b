-- uses: change_images
-- Each order's deciding image, unless that is a delete.
SELECT
    image ->> 'order_id' AS order_id,
    image ->> 'customer_email' AS customer_email,
    CASE WHEN json_type(image, 'order_date') LIKE '%BIGINT' THEN DATE '1970-01-01' + (image ->> 'order_date')::INTEGER
         ELSE try_strptime(image ->> 'order_date', ['%Y-%m-%d', '%Y%m%d'])::DATE END AS order_date,
    image ->> 'status' AS status,
    try_cast(image ->> 'total_amount' AS DECIMAL(12,2)) AS total_amount,
    try_cast(image ->> 'discount_amount' AS DECIMAL(12,2)) AS discount_amount,
    try_cast(image ->> 'shipping_amount' AS DECIMAL(12,2)) AS shipping_amount,
    image ->> 'payment_method' AS payment_method,
    image ->> 'channel' AS channel,
    op AS last_op,
    log_position
FROM change_images
WHERE kafka_topic = 'ecommerce.ecommerce_source.orders' AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY op = 'r', log_position DESC) = 1 AND NOT deleted
