-- uses: purchase_rows
-- Each buyer's record before the forecast cutoff, and what followed in 90 days.
SELECT
    buyer,
    count(*) FILTER (is_past) AS purchases,
    (sum(total_amount) FILTER (is_past))::DECIMAL(18, 2) AS revenue,
    (DATE '2024-09-21' - max(order_date) FILTER (is_past))::INTEGER AS recency_days,
    NOT bool_or(is_next) AS churned,
    day(min(order_date)) % 4 = 0 AS holdout,
    ifnull(sum(total_amount) FILTER (is_next), 0)::DECIMAL(18, 2) AS actual_revenue
FROM (
    SELECT *, order_date < '2024-09-21' AS is_past, order_date BETWEEN '2024-09-21' AND '2024-12-19' AS is_next
    FROM purchase_rows
)
WHERE buyer IS NOT NULL
GROUP BY buyer
HAVING bool_or(is_past)
