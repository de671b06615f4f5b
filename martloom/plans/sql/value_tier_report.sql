-- uses: customer_scores
-- The size and mean health of each value tier.
SELECT value_tier, count(engagement_status) AS customer_records, avg(customer_health_score) AS avg_health_score
FROM unnest(['platinum', 'gold', 'silver', 'bronze', 'prospect']) AS tiers(value_tier)
LEFT JOIN customer_scores USING (value_tier)
GROUP BY value_tier
