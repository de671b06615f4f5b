-- uses: scored_customers
-- The four scores of every customer.
SELECT
    customer_id, customer_email AS order_email,
    value_tier, engagement_status, campaign_engagement_level, customer_health_score
FROM scored_customers
