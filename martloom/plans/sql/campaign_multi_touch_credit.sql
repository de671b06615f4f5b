-- uses: eligible_touches
-- Revenue per campaign under three attribution rules.
SELECT
    campaign_id, count(DISTINCT order_id) AS purchases,
    ifnull(sum(total_amount) FILTER (touch_no = 1), 0)::DECIMAL(18, 2) AS first_touch_revenue,
    ifnull(sum(total_amount) FILTER (touch_no = touches), 0)::DECIMAL(18, 2) AS last_touch_revenue,
    sum(total_amount / touches) AS linear_revenue
FROM eligible_touches
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
