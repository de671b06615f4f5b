-- uses: customer_full_history
-- Moves between lifecycle stages and their durations.
WITH stays AS (
    SELECT *
    FROM customer_full_history
    WHERE lifecycle_stage IS NOT NULL
    QUALIFY lifecycle_stage IS DISTINCT FROM lag(lifecycle_stage) OVER (PARTITION BY customer_id ORDER BY valid_from)
),
moves AS (
    SELECT
        customer_id, lifecycle_stage AS from_stage, lead(lifecycle_stage) OVER in_turn AS to_stage,
        date_diff('microsecond', valid_from, lead(valid_from) OVER in_turn) / 86400000000 AS stay_days
    FROM stays
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    from_stage, to_stage, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
    avg(stay_days) AS mean_days, median(stay_days) AS median_days
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY ALL
