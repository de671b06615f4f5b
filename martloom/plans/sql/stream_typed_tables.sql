-- uses: all_raw_rows
-- Every raw row has one typed row.
SELECT
    raw_table,
    count(*) AS typed_rows,
    count(*) FILTER ((try_cast(record_value AS JSON) ->> '__deleted') = 'true') AS delete_rows,
    max(loaded_at) AS last_loaded_at
FROM all_raw_rows
GROUP BY raw_table
