-- uses: daily_ad_sums
-- The daily ad fact. Ratios are rounded in whole-number arithmetic on millionths.
SELECT
    ad_date, platform, campaign_id, campaign_name, ad_set_id, ad_set_name, impressions, clicks, cost,
    conversions::DOUBLE AS conversions, conversion_value::DOUBLE AS conversion_value, reach,
    CASE WHEN i > 0 THEN sign(k) * ((2000000 * abs(k) + i) // (2 * i)) / 10000 ELSE 0 END AS ctr,
    CASE WHEN k > 0 THEN sign(c) * ((200 * abs(c) + k) // (2 * k)) / 100 ELSE 0 END AS cpc,
    CASE WHEN i > 0 THEN sign(c) * ((200000 * abs(c) + i) // (2 * i)) / 100 ELSE 0 END AS cpm,
    CASE WHEN n > 0 THEN sign(c) * ((200 * abs(c) + n) // (2 * n)) / 100 ELSE 0 END AS cpa,
    CASE WHEN c > 0 THEN sign(v) * ((200 * abs(v) + c) // (2 * c)) / 100 ELSE 0 END AS roas
FROM (
    SELECT
        *,
        (impressions::DECIMAL(30, 6) * 1000000)::HUGEINT AS i,
        (clicks::DECIMAL(30, 6) * 1000000)::HUGEINT AS k,
        (cost::DECIMAL(30, 6) * 1000000)::HUGEINT AS c,
        (conversions::DECIMAL(30, 6) * 1000000)::HUGEINT AS n,
        (conversion_value::DECIMAL(30, 6) * 1000000)::HUGEINT AS v
    FROM daily_ad_sums
)
