-- uses: distinct_messages
-- Order-line messages joined to order messages within an hour.
WITH about_orders AS (SELECT *, payload ->> 'order_id' AS order_id FROM distinct_messages WHERE order_id IS NOT NULL)
SELECT
    line.kafka_partition AS item_partition, line.kafka_offset AS item_offset,
    head.kafka_partition AS order_partition, head.kafka_offset AS order_offset,
    line.order_id, line.payload ->> 'product_id' AS product_id, head.payload ->> 'status' AS order_status,
    date_diff('microsecond', head.message_time, line.message_time) / 1000000 AS lag_seconds
FROM (FROM about_orders WHERE raw_table = 'raw_ecom_order_items') AS line
LEFT JOIN (FROM about_orders WHERE raw_table = 'raw_ecom_orders') AS head
    ON line.order_id = head.order_id
    AND head.message_time BETWEEN line.message_time - INTERVAL 1 HOUR AND line.message_time + INTERVAL 1 HOUR
