-- uses: distinct_messages
-- The newest message of each source row, unless it is a delete.
SELECT kafka_topic, message_key, message_value, kafka_partition, kafka_offset, message_time
FROM distinct_messages
WHERE is_change AND message_key <> '' AND json_type(payload) = 'OBJECT'
QUALIFY (payload ->> '__deleted') IS DISTINCT FROM 'true' AND 1 = row_number() OVER (
    PARTITION BY kafka_topic, message_key ORDER BY message_time DESC, kafka_offset DESC, kafka_partition DESC
)
