-- uses: purchase_rows
-- Buyers scored by the share of buyers who do worse.
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        buyer, (DATE '2024-12-20' - max(order_date))::INTEGER AS recency_days, count(*) AS purchases,
        sum(total_amount)::DECIMAL(18, 2) AS revenue
    FROM purchase_rows
    WHERE buyer IS NOT NULL
    GROUP BY buyer
)
