-- uses: raw_objects
-- The top-level fields of each raw table by JSON kind.
SELECT
    raw_table, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_kind,
    count(*) AS row_count, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
    count(*) / any_value(objects) AS row_share
FROM (
    SELECT raw_table, loaded_at, objects, unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY raw_table) AS objects FROM raw_objects)
)
GROUP BY raw_table, field_name, json_kind
