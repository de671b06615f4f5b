-- uses: all_raw_rows, distinct_messages
-- Each partition's highest landed offset, and the landable messages beyond it.
WITH landed AS (SELECT raw_table, kafka_partition, max(kafka_offset) AS landed_through FROM all_raw_rows GROUP BY ALL)
SELECT
    raw_table, kafka_partition, landed_through,
    count(*) FILTER (waits) AS waiting_messages, min(message_time) FILTER (waits) AS waiting_since
FROM (
    SELECT *, landed_through IS NULL OR kafka_offset > landed_through AS waits
    FROM landed
    FULL JOIN (FROM distinct_messages WHERE raw_table IS NOT NULL AND json_valid(message_value))
        USING (raw_table, kafka_partition)
)
GROUP BY ALL
