-- uses: visit_views
-- Visits by their first day, and how many saw a product, then the cart, then the checkout.
WITH to_product AS (
    SELECT *, min(viewed_at) FILTER (starts_with(path, '/p/')) OVER (PARTITION BY visitor_id, visit) AS product_at
    FROM visit_views
),
to_cart AS (
    SELECT *, min(viewed_at) FILTER (path = '/cart' AND viewed_at > product_at) OVER (PARTITION BY visitor_id, visit) AS cart_at
    FROM to_product
),
visits AS (
    SELECT
        min(viewed_at)::DATE AS session_date, product_at, cart_at,
        min(viewed_at) FILTER (path = '/checkout' AND viewed_at > cart_at) AS checkout_at
    FROM to_cart
    GROUP BY visitor_id, visit, product_at, cart_at
)
SELECT
    session_date, count(*) AS sessions, count(product_at) AS product_sessions, count(cart_at) AS cart_sessions,
    count(checkout_at) AS checkout_sessions, avg(epoch(checkout_at - product_at)) AS mean_seconds_to_checkout
FROM visits
GROUP BY session_date
