-- uses: extract_google_ads, extract_fb_ads
-- Campaign return over the records extracted from the ad APIs. Ratios are rounded in whole-number
-- arithmetic on millionths.
WITH extracted AS (
    SELECT
        campaign_name, 'google_ads' AS platform, date, impressions, clicks,
        round(cost_micros::DECIMAL(19, 0) * 0.000001, 2) AS cost, conversions, conversion_value
    FROM extract_google_ads
    UNION ALL
    SELECT campaign_name, 'facebook_ads', date, impressions, clicks, spend::VARCHAR::DECIMAL(12, 2), actions, action_values
    FROM extract_fb_ads
),
campaigns AS (
    SELECT
        campaign_name, platform, min(ad_date) AS campaign_start, max(ad_date) AS campaign_end,
        campaign_end - campaign_start + 1 AS campaign_days,
        campaign_days * 1000000::HUGEINT AS d,
        sum(impressions)::BIGINT AS total_impressions,
        sum((cost::DECIMAL(30, 6) * 1000000)::HUGEINT) AS c,
        sum((clicks::DECIMAL(30, 6) * 1000000)::HUGEINT) AS k,
        sum((conversions::DECIMAL(30, 6) * 1000000)::HUGEINT) AS n,
        sum((conversion_value::DECIMAL(30, 6) * 1000000)::HUGEINT) AS v
    FROM (SELECT *, strptime(date, ['%Y-%m-%d', '%Y%m%d'])::DATE AS ad_date FROM extracted)
    GROUP BY campaign_name, platform
)
SELECT
    campaign_name, platform, campaign_start, campaign_end, campaign_days::INTEGER AS campaign_days,
    (c::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 2) AS total_spend,
    total_impressions,
    (k // 1000000)::BIGINT AS total_clicks,
    n / 1000000 AS total_conversions,
    v / 1000000 AS total_conversion_value,
    CASE WHEN c > 0 THEN sign(v - c) * ((20000 * abs(v - c) + c) // (2 * c)) / 100 ELSE 0 END AS roi_pct,
    CASE WHEN c > 0 THEN sign(v) * ((200 * abs(v) + c) // (2 * c)) / 100 ELSE 0 END AS roas,
    CASE WHEN n > 0 THEN sign(c) * ((200 * abs(c) + n) // (2 * n)) / 100 ELSE 0 END AS cost_per_acquisition,
    CASE WHEN k > 0 THEN sign(c) * ((200 * abs(c) + k) // (2 * k)) / 100 ELSE 0 END AS cost_per_click,
    CASE WHEN d > 0 THEN sign(c) * ((200 * abs(c) + d) // (2 * d)) / 100 ELSE NULL END AS daily_spend,
    CASE WHEN (c > 0 AND v >= c) IS NOT TRUE THEN 'underperforming' WHEN v < 3 * c THEN 'break_even'
         WHEN v < 5 * c THEN 'good' ELSE 'excellent' END AS performance_tier
FROM campaigns
