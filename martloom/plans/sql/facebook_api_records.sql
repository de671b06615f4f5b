-- uses: distinct_pages
-- The records on all pages of the social-ad API. A record is sound if none of its fields is null.
SELECT *, list_count(list_value(unpack(COLUMNS(*)::VARCHAR))) = 15 AS sound
FROM (
    SELECT
        feed, pull_id, attempt,
        record ->> '$.date_start' AS date,
        record ->> '$.campaign_id' AS campaign_id,
        record ->> '$.campaign_name' AS campaign_name,
        record ->> '$.adset_id' AS adset_id,
        record ->> '$.adset_name' AS adset_name,
        try_cast(record ->> '$.impressions' AS BIGINT) AS impressions,
        try_cast(record ->> '$.clicks' AS BIGINT) AS clicks,
        try_cast(record ->> '$.spend' AS DOUBLE) AS spend,
        list_reduce([0::BIGINT] || [
            CASE WHEN (entry ->> 'action_type') <> 'offsite_conversion' THEN 0
                 WHEN (entry ->> 'action_type') IS NOT NULL THEN try_cast(ifnull(entry ->> 'value', '0') AS BIGINT) END
            FOR entry IN json_extract(record, '$.actions[*]')
        ], lambda total, amount: total + amount) AS actions,
        list_reduce([0::DOUBLE] || [
            CASE WHEN (entry ->> 'action_type') <> 'offsite_conversion' THEN 0
                 WHEN (entry ->> 'action_type') IS NOT NULL THEN try_cast(ifnull(entry ->> 'value', '0') AS DOUBLE) END
            FOR entry IN json_extract(record, '$.action_values[*]')
        ], lambda total, amount: total + amount) AS action_values,
        try_cast(ifnull(record ->> '$.reach', '0') AS BIGINT) AS reach,
        try_cast(ifnull(record ->> '$.frequency', '0') AS DOUBLE) AS frequency
    FROM (SELECT *, unnest(parsed -> '$.data[*]') AS record FROM distinct_pages WHERE feed = 'fb_ads')
)
