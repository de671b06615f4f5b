-- uses: ad_performance_latest_extract, purchase_rows
-- Monthly spend, revenue and new buyers.
SELECT
    date_trunc('month', day)::DATE AS activity_month,
    ifnull(sum(cost), 0)::DECIMAL(18, 2) AS ad_spend,
    ifnull(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
    count(buyer) AS new_buyers,
    if(new_buyers > 0, ad_spend / new_buyers, 0) AS cost_per_new_buyer,
    if(ad_spend > 0, revenue / ad_spend, 0) AS revenue_per_spend
FROM (
    SELECT ad_date AS day, cost FROM ad_performance_latest_extract
    UNION ALL BY NAME SELECT order_date AS day, total_amount FROM purchase_rows
    UNION ALL BY NAME SELECT min(order_date) AS day, buyer FROM purchase_rows WHERE buyer IS NOT NULL GROUP BY buyer
)
GROUP BY activity_month
