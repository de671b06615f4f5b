-- uses: scored_customers
-- The customer dimension.
SELECT
    customer_id, email, first_name, last_name, first_name || ' ' || last_name AS full_name,
    company, industry, segment AS crm_segment, lifecycle_stage, lead_source,
    created_at AS customer_since, ((FROM report_day) - created_at::DATE)::INTEGER AS tenure_days,
    orders AS total_orders, revenue AS lifetime_revenue, ifnull(avg_order_value, 0) AS avg_order_value,
    first_order_date, last_order_date, customer_lifespan_days, total_items_purchased, purchase_channels,
    responses AS campaign_responses, ifnull(campaigns_engaged, 0) AS campaigns_engaged, last_campaign_response,
    value_tier, engagement_status, campaign_engagement_level, customer_health_score
FROM scored_customers
