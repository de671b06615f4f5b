-- uses: keyed_ad_rows
-- The newest pull of each day and ad set.
SELECT
    ad_date, platform, campaign_id, ad_set_id, campaign_name, ad_set_name,
    impressions, clicks, cost, conversions, conversion_value, reach, extracted_at,
    count(DISTINCT extracted_at) OVER same_key AS pulls
FROM keyed_ad_rows
WINDOW same_key AS (PARTITION BY ad_date, platform, campaign_id, ad_set_id)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY extracted_at DESC NULLS LAST, loaded_at DESC, kafka_offset DESC, kafka_partition DESC
)
