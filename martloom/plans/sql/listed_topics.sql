-- The topics that land, and their raw tables.
SELECT *, kafka_topic NOT LIKE 'marketing.%' AS is_change
FROM (VALUES
    ('crm.public.customers', 'raw_crm_customers'),
    ('crm.public.contacts', 'raw_crm_contacts'),
    ('crm.public.campaigns', 'raw_crm_campaigns'),
    ('crm.public.campaign_responses', 'raw_crm_campaign_responses'),
    ('ecommerce.ecommerce_source.orders', 'raw_ecom_orders'),
    ('ecommerce.ecommerce_source.order_items', 'raw_ecom_order_items'),
    ('ecommerce.ecommerce_source.products', 'raw_ecom_products'),
    ('ecommerce.ecommerce_source.page_views', 'raw_ecom_page_views'),
    ('marketing.ga_sessions', 'raw_ga_sessions'),
    ('marketing.google_ads', 'raw_google_ads'),
    ('marketing.fb_ads', 'raw_fb_ads')
) AS topics(kafka_topic, raw_table)
