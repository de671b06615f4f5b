-- uses: purchase_rows
-- Monthly first-purchase cohorts over time.
WITH cohorts AS (
    SELECT buyer, date_trunc('month', min(order_date))::DATE AS cohort_month FROM purchase_rows GROUP BY buyer
),
cells AS (
    SELECT
        cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
        count(DISTINCT buyer) AS active_buyers, sum(total_amount)::DECIMAL(18, 2) AS revenue
    FROM purchase_rows JOIN cohorts USING (buyer)
    GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, active_buyers, active_buyers / cohort_size AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_buyer
FROM cells JOIN (SELECT cohort_month, count(buyer) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)
