-- uses: distinct_messages
-- Change events per topic and hour.
SELECT
    kafka_topic, date_trunc('hour', message_time) AS hour_start,
    count(*) AS changes, count(*) FILTER ((payload ->> '__deleted') = 'true') AS deletes
FROM distinct_messages
WHERE is_change AND message_value IS NOT NULL
GROUP BY ALL
