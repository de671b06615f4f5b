-- uses: ad_rows
-- Ad records added up per day, campaign and ad set, in decimals.
SELECT
    ad_date, platform, campaign_id, campaign_name, ad_set_id, ad_set_name,
    sum(COLUMNS(['impressions', 'clicks', 'reach']))::BIGINT,
    sum(COLUMNS(['conversions', 'conversion_value'])::DECIMAL(30, 6)),
    sum(cost)::DECIMAL(18, 2) AS cost
FROM ad_rows
GROUP BY ALL
