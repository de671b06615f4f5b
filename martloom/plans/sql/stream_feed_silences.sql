-- uses: distinct_messages
-- The pauses of over an hour in each change topic.
SELECT *, if(silent_until > silent_from + INTERVAL 6 HOUR, 'error', 'warn') AS severity
FROM (
    SELECT
        kafka_topic, lag(message_time) OVER (PARTITION BY kafka_topic ORDER BY message_time) AS silent_from,
        message_time AS silent_until
    FROM distinct_messages
    WHERE is_change
)
WHERE silent_until > silent_from + INTERVAL 1 HOUR
