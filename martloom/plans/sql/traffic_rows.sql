-- Every raw web-traffic record, typed.
SELECT
    CASE WHEN json_type(payload, 'date') LIKE '%BIGINT' THEN DATE '1970-01-01' + (payload ->> 'date')::INTEGER
         ELSE try_strptime(payload ->> 'date', ['%Y-%m-%d', '%Y%m%d'])::DATE END AS date,
    payload ->> 'source' AS source,
    payload ->> 'medium' AS medium,
    payload ->> 'campaign' AS campaign,
    try_cast(payload ->> 'sessions' AS BIGINT) AS sessions,
    try_cast(payload ->> 'users' AS BIGINT) AS users,
    try_cast(payload ->> 'new_users' AS BIGINT) AS new_users,
    try_cast(payload ->> 'pageviews' AS BIGINT) AS pageviews,
    try_cast(payload ->> 'bounce_rate' AS DOUBLE) AS bounce_rate,
    try_cast(payload ->> 'avg_session_duration' AS DOUBLE) AS avg_session_duration,
    try_cast(payload ->> 'goal_completions' AS BIGINT) AS goal_completions,
    CASE WHEN json_type(payload, 'extracted_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'extracted_at')::BIGINT)
         ELSE try_cast(payload ->> 'extracted_at' AS TIMESTAMP) END AS extracted_at,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_ga_sessions)
