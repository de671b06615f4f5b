-- uses: latest_orders
-- Completed revenue per day and channel.
SELECT order_date, channel, count(*) AS order_count, ifnull(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM latest_orders
WHERE order_id IS NOT NULL AND status = 'completed' AND order_date IS NOT NULL AND NOT deleted
GROUP BY ALL
