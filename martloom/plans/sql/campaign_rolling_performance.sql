-- uses: ad_performance_latest_extract
-- Each campaign day set against all the campaign's days up to it.
WITH campaign_days AS (
    SELECT platform, campaign_id, ad_date, ifnull(sum(cost), 0) AS cost, ifnull(sum(conversion_value), 0) AS worth
    FROM ad_performance_latest_extract
    GROUP BY ALL
)
SELECT
    platform, campaign_id, today.ad_date, today.cost::DECIMAL(18, 2) AS cost,
    (sum(past.cost) FILTER (today.ad_date - past.ad_date < 7))::DECIMAL(18, 2) AS cost_7d,
    if(cost_7d > 0, sum(past.worth) FILTER (today.ad_date - past.ad_date < 7) / cost_7d, 0) AS roas_7d,
    sum(past.cost)::DECIMAL(18, 2) AS cost_to_date,
    count(*) FILTER (today.ad_date - past.ad_date BETWEEN 1 AND 14) >= 5
        AND sum(today.cost - 3 * past.cost) FILTER (today.ad_date - past.ad_date BETWEEN 1 AND 14) > 0 AS spend_spike
FROM campaign_days today JOIN campaign_days past USING (platform, campaign_id)
WHERE past.ad_date <= today.ad_date
GROUP BY platform, campaign_id, today.ad_date, today.cost
