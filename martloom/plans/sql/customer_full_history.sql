-- uses: customer_rows
-- One version per customer and update time.
SELECT
    customer_id, (row_number() OVER versions)::INTEGER AS version_no,
    email, company, industry, segment, lifecycle_stage, lead_source, deleted,
    updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to
FROM (
    SELECT *
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, updated_at ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC
    )
)
WINDOW versions AS (PARTITION BY customer_id ORDER BY updated_at)
