-- uses: customers_at_snapshots
-- A life is a stretch of runs in which a customer is not deleted. Each life is versioned on its own, and
-- ends at the next run that finds the customer deleted.
WITH lives AS (
    SELECT
        *,
        count(*) FILTER (deleted) OVER (PARTITION BY customer_id ORDER BY run_time) AS life,
        min(run_time) FILTER (deleted) OVER (PARTITION BY customer_id ORDER BY run_time DESC) AS life_end
    FROM customers_at_snapshots
),
openings AS (
    SELECT *
    FROM lives
    WHERE NOT deleted
    WINDOW earlier AS (PARTITION BY customer_id, life ORDER BY run_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0
        OR (first_value(updated_at) OVER earlier IS NOT NULL AND updated_at > max(updated_at) OVER earlier)
)
SELECT
    customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY run_time))::INTEGER AS version_no,
    email, segment, lifecycle_stage, updated_at AS valid_from, ifnull(next_update, life_end) AS valid_to,
    CASE WHEN next_update IS NOT NULL THEN 'update' WHEN life_end IS NOT NULL THEN 'delete' END AS closed_by
FROM (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id, life ORDER BY run_time) AS next_update FROM openings)
