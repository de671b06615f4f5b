-- uses: customer_scores, all_raw_rows, daily_ad_sums
-- The four headline figures. Ratios are rounded in whole-number arithmetic on millionths.
SELECT
    (SELECT count(*) FROM customer_scores) AS customer_records,
    (
        SELECT count(*) / 24
        FROM all_raw_rows
        WHERE raw_table SIMILAR TO 'raw_(crm|ecom)_.*' AND loaded_at >= '2024-12-19 12:00' AND loaded_at < '2024-12-20 12:00'
    ) AS changes_per_hour,
    ad_spend_mtd,
    CASE WHEN c > 0 THEN sign(v) * ((200 * abs(v) + c) // (2 * c)) / 100 ELSE 0 END AS blended_roas
FROM (
    SELECT
        ifnull(sum(cost), 0)::DECIMAL(18, 2) AS ad_spend_mtd,
        (ad_spend_mtd::DECIMAL(30, 6) * 1000000)::HUGEINT AS c,
        (ifnull(sum(conversion_value), 0)::DECIMAL(30, 6) * 1000000)::HUGEINT AS v
    FROM daily_ad_sums
    WHERE ad_date BETWEEN '2024-12-01' AND '2024-12-20'
)
