-- uses: report_day, stg_crm_customers, customer_order_summary, campaign_engagement, value_tiers, recency_statuses, response_levels
-- Customers with their figures and scores.
SELECT
    *,
    (SELECT arg_max(tier, least_revenue) FROM value_tiers WHERE revenue >= least_revenue) AS value_tier,
    ifnull(
        (SELECT arg_min(recency, most_idle_days) FROM recency_statuses WHERE idle_days <= most_idle_days),
        'never_purchased'
    ) AS engagement_status,
    (SELECT arg_max(level, least_responses) FROM response_levels WHERE responses >= least_responses)
        AS campaign_engagement_level,
    round(least(5 * orders + 0.01 * least(revenue, 3000) + 3 * responses + if(idle_days <= 30, 20, 0), 100))::INTEGER
        AS customer_health_score
FROM (
    SELECT
        *,
        ifnull(total_orders, 0) AS orders,
        ifnull(lifetime_revenue, 0) AS revenue,
        ifnull(campaign_responses, 0) AS responses,
        (FROM report_day) - last_order_date AS idle_days
    FROM stg_crm_customers
    LEFT JOIN campaign_engagement USING (customer_id)
    LEFT JOIN customer_order_summary ON lower(email) = lower(customer_email)
)
