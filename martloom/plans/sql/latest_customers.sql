-- uses: customer_rows
-- The last loaded row of each customer.
SELECT * EXCLUDE (kafka_offset, kafka_partition)
FROM customer_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC) = 1
