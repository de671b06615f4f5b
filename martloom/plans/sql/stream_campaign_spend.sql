-- uses: distinct_messages
-- Campaign totals over the newest message of each day and ad set.
WITH reported AS (
    SELECT
        raw_table = 'raw_google_ads' AS is_search,
        if(is_search, 'google_ads', 'facebook_ads') AS platform,
        CASE WHEN json_type(payload, 'date') LIKE '%BIGINT' THEN DATE '1970-01-01' + (payload ->> 'date')::INTEGER
             ELSE try_strptime(payload ->> 'date', ['%Y-%m-%d', '%Y%m%d'])::DATE END AS ad_date,
        payload ->> 'campaign_id' AS campaign_id,
        payload ->> if(is_search, 'ad_group_id', 'adset_id') AS ad_set_id,
        try_cast(payload ->> 'clicks' AS BIGINT) AS clicks,
        if(
            is_search,
            try_cast(round(try_cast(payload ->> 'cost_micros' AS BIGINT)::DECIMAL(19, 0) * 0.000001, 2) AS DECIMAL(12, 2)),
            try_cast(payload ->> 'spend' AS DECIMAL(12, 2))
        ) AS cost,
        try_cast(payload ->> if(is_search, 'conversion_value', 'action_values') AS DOUBLE) AS conversion_value,
        CASE WHEN json_type(payload, 'extracted_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'extracted_at')::BIGINT)
             ELSE try_cast(payload ->> 'extracted_at' AS TIMESTAMP) END AS extracted_at,
        message_time, kafka_offset, kafka_partition
    FROM distinct_messages
    WHERE raw_table IN ('raw_google_ads', 'raw_fb_ads')
),
newest AS (
    SELECT *
    FROM reported
    WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_set_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ad_date, platform, campaign_id, ad_set_id
        ORDER BY extracted_at DESC NULLS LAST, message_time DESC, kafka_offset DESC, kafka_partition DESC
    )
)
SELECT
    platform, campaign_id, count(DISTINCT ad_date) AS ad_days, max(ad_date) AS last_ad_date,
    ifnull(sum(clicks), 0)::BIGINT AS clicks, ifnull(sum(cost), 0)::DECIMAL(18, 2) AS cost,
    ifnull(sum(conversion_value), 0) AS conversion_value
FROM newest
GROUP BY ALL
