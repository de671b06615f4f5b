-- uses: distinct_messages
-- The messages that belong in a raw table, as raw rows without a load time.
SELECT
    raw_table, ifnull(message_key, '') AS record_key, message_value AS record_value,
    kafka_topic, kafka_partition, kafka_offset
FROM distinct_messages
WHERE raw_table IS NOT NULL AND json_valid(message_value)
