-- uses: distinct_pages
-- The records on all pages of the traffic API. A record is sound if none of its fields is null.
SELECT *, list_count(list_value(unpack(COLUMNS(*)::VARCHAR))) = 14 AS sound
FROM (
    SELECT
        feed, pull_id, attempt,
        record ->> '$.dimensionValues[0].value' AS date,
        record ->> '$.dimensionValues[1].value' AS source,
        record ->> '$.dimensionValues[2].value' AS medium,
        record ->> '$.dimensionValues[3].value' AS campaign,
        try_cast(record ->> '$.metricValues[0].value' AS INTEGER) AS sessions,
        try_cast(record ->> '$.metricValues[1].value' AS INTEGER) AS users,
        try_cast(record ->> '$.metricValues[2].value' AS INTEGER) AS new_users,
        try_cast(record ->> '$.metricValues[3].value' AS INTEGER) AS pageviews,
        try_cast(record ->> '$.metricValues[4].value' AS DOUBLE) AS bounce_rate,
        try_cast(record ->> '$.metricValues[5].value' AS DOUBLE) AS avg_session_duration,
        try_cast(record ->> '$.metricValues[6].value' AS INTEGER) AS goal_completions
    FROM (SELECT *, unnest(parsed -> '$.rows[*]') AS record FROM distinct_pages WHERE feed = 'ga_sessions')
)
