-- uses: fct_purchases, distinct_touches
-- The touches up to each customer's first purchase, each with the campaign that follows it.
SELECT
    campaign_id, lead(campaign_id) OVER journey AS next_campaign_id,
    row_number() OVER journey = 1 AS is_entry, won_on IS NOT NULL AS is_won
FROM distinct_touches
LEFT JOIN (SELECT customer_id, min(order_date) AS won_on FROM fct_purchases GROUP BY ALL) USING (customer_id)
WHERE won_on IS NULL OR responded_at::DATE <= won_on
WINDOW journey AS (PARTITION BY customer_id ORDER BY responded_at, campaign_id)
