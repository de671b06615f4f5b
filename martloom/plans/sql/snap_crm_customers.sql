-- uses: customers_at_snapshots
-- A run opens a version if it is the customer's first, or if it brings a new highest update time and the
-- first had one at all.
WITH openings AS (
    SELECT *
    FROM customers_at_snapshots
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY run_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0
        OR (first_value(updated_at) OVER earlier IS NOT NULL AND updated_at > max(updated_at) OVER earlier)
)
SELECT
    * EXCLUDE (deleted, run_time),
    (row_number() OVER runs)::INTEGER AS version_no,
    updated_at AS valid_from,
    lead(updated_at) OVER runs AS valid_to,
    md5(version_no || '|' || customer_id) AS scd_id
FROM openings
WINDOW runs AS (PARTITION BY customer_id ORDER BY run_time)
