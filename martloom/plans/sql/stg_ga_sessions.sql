-- uses: traffic_rows
-- Typed web-traffic records.
SELECT date AS session_date, * EXCLUDE (date, extracted_at, kafka_offset, kafka_partition) FROM traffic_rows
