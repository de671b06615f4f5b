-- uses: report_day, latest_customers, latest_orders, campaign_engagement, value_tiers, recency_statuses
-- Existing customers with the existing orders of their email, in any case.
WITH buyers AS (
    SELECT lower(customer_email) AS buyer, count(*) AS orders, sum(total_amount) AS revenue, max(order_date) AS last_order_date
    FROM latest_orders
    WHERE order_id IS NOT NULL AND NOT deleted AND status = 'completed'
    GROUP BY ALL
),
figures AS (
    SELECT
        customer_id, email, ifnull(orders, 0) AS total_orders, ifnull(revenue, 0)::DECIMAL(18, 2) AS lifetime_revenue,
        last_order_date, ifnull(campaign_responses, 0) AS campaign_responses,
        (FROM report_day) - last_order_date AS idle_days
    FROM latest_customers
    LEFT JOIN campaign_engagement USING (customer_id)
    LEFT JOIN buyers ON lower(email) = buyer
    WHERE customer_id IS NOT NULL AND NOT deleted
)
SELECT
    * EXCLUDE (idle_days),
    (SELECT arg_max(tier, least_revenue) FROM value_tiers WHERE lifetime_revenue >= least_revenue) AS value_tier,
    ifnull(
        (SELECT arg_min(recency, most_idle_days) FROM recency_statuses WHERE idle_days <= most_idle_days),
        'never_purchased'
    ) AS engagement_status,
    round(least(
        5 * total_orders + 0.01 * least(lifetime_revenue, 3000) + 3 * campaign_responses + if(idle_days <= 30, 20, 0), 100
    ))::INTEGER AS customer_health_score
FROM figures
