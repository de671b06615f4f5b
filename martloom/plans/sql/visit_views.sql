-- uses: distinct_messages
-- Page views, numbered by the visit that they belong to. A pause of over 30 minutes begins a new one.
WITH views AS (
    SELECT
        payload ->> 'visitor_id' AS visitor_id,
        payload ->> 'path' AS path,
        CASE WHEN json_type(payload, 'viewed_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'viewed_at')::BIGINT)
             ELSE try_cast(payload ->> 'viewed_at' AS TIMESTAMP) END AS viewed_at
    FROM distinct_messages
    WHERE raw_table = 'raw_ecom_page_views' AND (payload ->> '__deleted') IS DISTINCT FROM 'true'
),
pauses AS (
    SELECT *, viewed_at > lag(viewed_at) OVER (PARTITION BY visitor_id ORDER BY viewed_at) + INTERVAL 30 MINUTE AS paused
    FROM views
    WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL
)
SELECT *, count(*) FILTER (paused) OVER (PARTITION BY visitor_id ORDER BY viewed_at) AS visit FROM pauses
