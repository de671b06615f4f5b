-- Every raw search-ad record, typed.
SELECT
    CASE WHEN json_type(payload, 'date') LIKE '%BIGINT' THEN DATE '1970-01-01' + (payload ->> 'date')::INTEGER
         ELSE try_strptime(payload ->> 'date', ['%Y-%m-%d', '%Y%m%d'])::DATE END AS date,
    payload ->> 'campaign_id' AS campaign_id,
    payload ->> 'campaign_name' AS campaign_name,
    payload ->> 'ad_group_id' AS ad_group_id,
    payload ->> 'ad_group_name' AS ad_group_name,
    try_cast(payload ->> 'impressions' AS BIGINT) AS impressions,
    try_cast(payload ->> 'clicks' AS BIGINT) AS clicks,
    try_cast(payload ->> 'cost_micros' AS BIGINT) AS cost_micros,
    try_cast(payload ->> 'conversions' AS DOUBLE) AS conversions,
    try_cast(payload ->> 'conversion_value' AS DOUBLE) AS conversion_value,
    CASE WHEN json_type(payload, 'extracted_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'extracted_at')::BIGINT)
         ELSE try_cast(payload ->> 'extracted_at' AS TIMESTAMP) END AS extracted_at,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_google_ads)
