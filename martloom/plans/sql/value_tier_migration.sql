-- uses: order_rows, value_tiers
-- Buyers by their tier at mid-year and now.
WITH states AS (
    SELECT *
    FROM order_rows JOIN (VALUES ('then'), ('now')) AS views(seen) ON seen = 'now' OR loaded_at < '2024-07-01'
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seen, order_id ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC
    )
),
revenues AS (
    SELECT
        ifnull(sum(total_amount) FILTER (status = 'completed' AND seen = 'then'), 0) AS revenue_then,
        ifnull(sum(total_amount) FILTER (status = 'completed' AND seen = 'now'), 0) AS revenue_now
    FROM states
    WHERE customer_email <> ''
    GROUP BY lower(customer_email)
)
SELECT
    (SELECT arg_max(tier, least_revenue) FROM value_tiers WHERE revenue_then >= least_revenue) AS tier_then,
    (SELECT arg_max(tier, least_revenue) FROM value_tiers WHERE revenue_now >= least_revenue) AS tier_now,
    count(*) AS buyers,
    sum(revenue_now - revenue_then)::DECIMAL(18, 2) AS revenue_change
FROM revenues
GROUP BY tier_then, tier_now
