-- The rows of the seven raw tables, each with its table's name.
SELECT 'raw_crm_customers' AS raw_table, * FROM raw_crm_customers
UNION ALL BY NAME SELECT 'raw_crm_campaign_responses' AS raw_table, * FROM raw_crm_campaign_responses
UNION ALL BY NAME SELECT 'raw_ecom_orders' AS raw_table, * FROM raw_ecom_orders
UNION ALL BY NAME SELECT 'raw_ecom_order_items' AS raw_table, * FROM raw_ecom_order_items
UNION ALL BY NAME SELECT 'raw_ga_sessions' AS raw_table, * FROM raw_ga_sessions
UNION ALL BY NAME SELECT 'raw_google_ads' AS raw_table, * FROM raw_google_ads
UNION ALL BY NAME SELECT 'raw_fb_ads' AS raw_table, * FROM raw_fb_ads
