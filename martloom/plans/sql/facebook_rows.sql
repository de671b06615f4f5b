-- Every raw social-ad record, typed.
SELECT
    CASE WHEN json_type(payload, 'date') LIKE '%BIGINT' THEN DATE '1970-01-01' + (payload ->> 'date')::INTEGER
         ELSE try_strptime(payload ->> 'date', ['%Y-%m-%d', '%Y%m%d'])::DATE END AS date,
    payload ->> 'campaign_id' AS campaign_id,
    payload ->> 'campaign_name' AS campaign_name,
    payload ->> 'adset_id' AS adset_id,
    payload ->> 'adset_name' AS adset_name,
    try_cast(payload ->> 'impressions' AS BIGINT) AS impressions,
    try_cast(payload ->> 'clicks' AS BIGINT) AS clicks,
    try_cast(payload ->> 'spend' AS DECIMAL(12,2)) AS spend,
    try_cast(payload ->> 'actions' AS BIGINT) AS actions,
    try_cast(payload ->> 'action_values' AS DOUBLE) AS action_values,
    try_cast(payload ->> 'reach' AS BIGINT) AS reach,
    try_cast(payload ->> 'frequency' AS DOUBLE) AS frequency,
    CASE WHEN json_type(payload, 'extracted_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'extracted_at')::BIGINT)
         ELSE try_cast(payload ->> 'extracted_at' AS TIMESTAMP) END AS extracted_at,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_fb_ads)
