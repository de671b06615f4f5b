-- uses: distinct_messages
-- The messages that do not land.
SELECT
    kafka_topic, kafka_partition, kafka_offset,
    CASE WHEN raw_table IS NULL THEN 'unlisted_topic' WHEN message_value IS NULL THEN 'tombstone'
         WHEN NOT json_valid(message_value) THEN 'invalid_json' END AS reason,
    message_key, message_value, message_time
FROM distinct_messages
WHERE reason IS NOT NULL
