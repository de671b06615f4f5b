-- uses: daily_ad_sums, fct_ad_performance_incremental
-- The days on which the two builds of the ad fact differ.
SELECT
    ad_date, platform, ifnull(whole.n, 0) AS full_rows, ifnull(stored.n, 0) AS incremental_rows,
    ifnull(whole.cost, 0)::DECIMAL(18, 2) AS full_cost, ifnull(stored.cost, 0)::DECIMAL(18, 2) AS incremental_cost,
    (full_cost - incremental_cost)::DECIMAL(18, 2) AS cost_gap
FROM (SELECT ad_date, platform, count(*) AS n, sum(cost) AS cost FROM daily_ad_sums GROUP BY ALL) AS whole
FULL JOIN (
    SELECT ad_date, platform, count(*) AS n, sum(cost) AS cost FROM fct_ad_performance_incremental GROUP BY ALL
) AS stored USING (ad_date, platform)
WHERE ad_date IS NOT NULL AND (full_rows <> incremental_rows OR cost_gap <> 0)
