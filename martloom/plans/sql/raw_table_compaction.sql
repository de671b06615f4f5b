-- uses: all_raw_rows
-- The earliest copy of each raw row.
SELECT
    raw_table, record_key, record_value, kafka_topic, kafka_partition, kafka_offset, loaded_at,
    count(*) OVER message AS copies
FROM all_raw_rows
WINDOW message AS (PARTITION BY raw_table, kafka_partition, kafka_offset)
QUALIFY row_number() OVER (message ORDER BY loaded_at) = 1
