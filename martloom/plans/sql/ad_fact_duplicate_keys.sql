-- uses: daily_ad_sums
-- The keys with several rows in the daily ad fact.
SELECT
    ad_date, platform, campaign_id, ad_set_id, count(*) AS fact_rows,
    ifnull(string_agg(DISTINCT campaign_name, ', ' ORDER BY campaign_name), '') AS campaign_names,
    sum(cost)::DECIMAL(18, 2) AS cost
FROM daily_ad_sums
WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_set_id IS NOT NULL
GROUP BY ALL
HAVING fact_rows > 1
