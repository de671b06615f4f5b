-- uses: dim_customer_360, fct_ad_performance_daily, fct_marketing_attribution, fct_campaign_roi
-- The ten data tests, each as its own count.
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'dim_customer_360', 'customer_id', 'not_null', count(*)
    FROM dim_customer_360 WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_customer_360', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM dim_customer_360 GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_customer_360', 'value_tier', 'accepted_values', count(*)
    FROM dim_customer_360 WHERE value_tier NOT IN ('platinum', 'gold', 'silver', 'bronze', 'prospect')
    UNION ALL SELECT 'dim_customer_360', 'engagement_status', 'accepted_values', count(*)
    FROM dim_customer_360 WHERE engagement_status NOT IN ('active', 'cooling', 'at_risk', 'churned', 'never_purchased')
    UNION ALL SELECT 'dim_customer_360', 'customer_health_score', 'between', count(*)
    FROM dim_customer_360 WHERE customer_health_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'fct_ad_performance_daily', 'platform', 'accepted_values', count(*)
    FROM fct_ad_performance_daily WHERE platform NOT IN ('google_ads', 'facebook_ads')
    UNION ALL SELECT 'fct_ad_performance_daily', 'impressions', 'between', count(*)
    FROM fct_ad_performance_daily WHERE impressions < 0
    UNION ALL SELECT 'fct_marketing_attribution', 'session_date', 'not_null', count(*)
    FROM fct_marketing_attribution WHERE session_date IS NULL
    UNION ALL SELECT 'fct_campaign_roi', 'campaign_name', 'not_null', count(*)
    FROM fct_campaign_roi WHERE campaign_name IS NULL
    UNION ALL SELECT 'fct_campaign_roi', 'performance_tier', 'accepted_values', count(*)
    FROM fct_campaign_roi WHERE performance_tier NOT IN ('excellent', 'good', 'break_even', 'underperforming')
) AS tests(model, column_name, test, failures)
