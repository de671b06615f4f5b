-- The age of each raw table's last load.
SELECT
    *,
    date_diff('microsecond', last_loaded_at, TIMESTAMP '2024-12-20 12:00') / 1000000 AS age_seconds,
    CASE WHEN age_seconds <= 3600 THEN 'pass' WHEN age_seconds <= 6 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'raw_crm_customers', max(loaded_at) FROM raw_crm_customers
    UNION ALL SELECT 'raw_crm_campaign_responses', max(loaded_at) FROM raw_crm_campaign_responses
    UNION ALL SELECT 'raw_ecom_orders', max(loaded_at) FROM raw_ecom_orders
    UNION ALL SELECT 'raw_ecom_order_items', max(loaded_at) FROM raw_ecom_order_items
    UNION ALL SELECT 'raw_ga_sessions', max(loaded_at) FROM raw_ga_sessions
    UNION ALL SELECT 'raw_google_ads', max(loaded_at) FROM raw_google_ads
    UNION ALL SELECT 'raw_fb_ads', max(loaded_at) FROM raw_fb_ads
) AS loads(raw_table, last_loaded_at)
