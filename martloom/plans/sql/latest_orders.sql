-- uses: order_rows
-- The last loaded row of each order.
SELECT * EXCLUDE (kafka_offset, kafka_partition)
FROM order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC) = 1
