-- uses: all_raw_rows
-- The raw rows whose payload is a JSON object.
SELECT *, try_cast(record_value AS JSON) AS payload FROM all_raw_rows WHERE json_type(payload) = 'OBJECT'
