-- uses: ad_rows
-- Typed social-ad records.
SELECT
    ad_date, campaign_id, campaign_name, ad_set_id AS adset_id, ad_set_name AS adset_name, impressions, clicks,
    cost, conversions::BIGINT AS conversions, conversion_value, reach, frequency, platform, loaded_at
FROM ad_rows
WHERE platform = 'facebook_ads'
