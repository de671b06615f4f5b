-- uses: fct_campaign_roi
-- The five campaigns with the best return.
SELECT
    (row_number() OVER (ORDER BY roas DESC NULLS LAST, campaign_name NULLS LAST, platform))::INTEGER AS roas_rank,
    campaign_name, platform, roas, performance_tier
FROM fct_campaign_roi
QUALIFY roas_rank <= 5
