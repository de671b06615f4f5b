-- uses: ad_performance_latest_extract, attribution_latest_extract
-- Spend beside paid traffic.
WITH spend AS (
    SELECT
        ad_date AS activity_date, lower(campaign_name) AS name,
        sum(cost)::DECIMAL(18, 2) AS cost, sum(clicks)::BIGINT AS clicks
    FROM ad_performance_latest_extract
    GROUP BY ALL
),
visits AS (
    SELECT
        session_date AS activity_date, lower(campaign) AS name,
        sum(sessions)::BIGINT AS sessions, sum(conversions)::BIGINT AS site_conversions
    FROM attribution_latest_extract
    WHERE channel_group IN ('paid_search', 'paid_social')
    GROUP BY ALL
)
SELECT
    activity_date, name AS campaign,
    CASE WHEN spend.name IS NULL THEN 'sessions_only' WHEN visits.name IS NULL THEN 'ads_only' ELSE 'both' END AS coverage,
    cost, clicks, sessions, site_conversions, CASE WHEN sessions > 0 THEN cost / sessions END AS cost_per_session
FROM spend FULL JOIN visits USING (activity_date, name)
WHERE name IS NOT NULL
