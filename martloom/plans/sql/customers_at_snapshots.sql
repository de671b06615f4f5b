-- uses: customer_rows
-- Each customer's latest row at each of the four snapshot runs.
SELECT * EXCLUDE (kafka_offset, kafka_partition)
FROM customer_rows
JOIN unnest(['2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01']::TIMESTAMP[]) AS runs(run_time) ON loaded_at < run_time
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, run_time ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC
)
