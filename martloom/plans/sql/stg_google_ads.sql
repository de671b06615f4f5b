-- uses: ad_rows
-- Typed search-ad records.
SELECT
    ad_date, campaign_id, campaign_name, ad_set_id AS ad_group_id, ad_set_name AS ad_group_name,
    impressions, clicks, cost, conversions, conversion_value, platform, loaded_at
FROM ad_rows
WHERE platform = 'google_ads'
