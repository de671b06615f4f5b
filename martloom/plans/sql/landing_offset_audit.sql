-- uses: all_raw_rows
-- The holes in each partition's offsets.
SELECT
    raw_table, kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY raw_table, kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_count,
    resumed_at
FROM (SELECT raw_table, kafka_partition, kafka_offset, min(loaded_at) AS resumed_at FROM all_raw_rows GROUP BY ALL)
QUALIFY missing_count > 0
