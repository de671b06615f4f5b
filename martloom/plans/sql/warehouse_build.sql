-- uses: data_test_suite, stg_ga_sessions, stg_google_ads, stg_fb_ads
-- The size and the failed tests of every model.
SELECT *, (SELECT count(*) FROM data_test_suite t WHERE t.model = built.model AND status = 'fail') AS failed_tests
FROM (
    SELECT 'stg_crm_customers', 'view', count(*) FROM stg_crm_customers
    UNION ALL SELECT 'stg_ecom_orders', 'view', count(*) FROM stg_ecom_orders
    UNION ALL SELECT 'stg_ecom_order_items', 'view', count(*) FROM stg_ecom_order_items
    UNION ALL SELECT 'stg_ga_sessions', 'view', count(*) FROM stg_ga_sessions
    UNION ALL SELECT 'stg_google_ads', 'view', count(*) FROM stg_google_ads
    UNION ALL SELECT 'stg_fb_ads', 'view', count(*) FROM stg_fb_ads
    UNION ALL SELECT 'dim_customer_360', 'table', count(*) FROM dim_customer_360
    UNION ALL SELECT 'fct_campaign_roi', 'table', count(*) FROM fct_campaign_roi
    UNION ALL SELECT 'fct_marketing_attribution', 'table', count(*) FROM fct_marketing_attribution
    UNION ALL SELECT 'fct_ad_performance_daily', 'incremental', count(*) FROM fct_ad_performance_daily
    UNION ALL SELECT 'snap_crm_customers', 'snapshot', count(customer_id) FROM stg_crm_customers
) AS built(model, materialization, row_count)
