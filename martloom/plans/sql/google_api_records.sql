-- uses: distinct_pages
-- The records on all pages of the search-ad API. A record is sound if none of its fields is null.
SELECT *, list_count(list_value(unpack(COLUMNS(*)::VARCHAR))) = 13 AS sound
FROM (
    SELECT
        feed, pull_id, attempt,
        record ->> '$.segments.date' AS date,
        record ->> '$.campaign.id' AS campaign_id,
        record ->> '$.campaign.name' AS campaign_name,
        record ->> '$.adGroup.id' AS ad_group_id,
        record ->> '$.adGroup.name' AS ad_group_name,
        try_cast(record ->> '$.metrics.impressions' AS BIGINT) AS impressions,
        try_cast(record ->> '$.metrics.clicks' AS BIGINT) AS clicks,
        try_cast(record ->> '$.metrics.costMicros' AS BIGINT) AS cost_micros,
        try_cast(record ->> '$.metrics.conversions' AS DOUBLE) AS conversions,
        try_cast(record ->> '$.metrics.conversionsValue' AS DOUBLE) AS conversion_value
    FROM (SELECT *, unnest(parsed -> '$[*].results[*]') AS record FROM distinct_pages WHERE feed = 'google_ads')
)
