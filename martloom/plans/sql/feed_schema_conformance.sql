-- uses: all_raw_rows
-- Every metric payload tested against every field of its schema.
WITH declared AS (
    SELECT
        regexp_extract(subject, '^marketing[.](ga_sessions|google_ads|fb_ads)-value$', 1) AS feed,
        unnest(definition::JSON ->> '$.fields[*].name') AS field_name,
        unnest(definition::JSON ->> '$.fields[*].type') AS avro_type
    FROM record_schemas
    WHERE schema_version = 2 AND feed <> ''
),
verdicts AS (
    SELECT
        feed, field_name,
        ifnull(json_type(payload, field_name), 'NULL') AS kind,
        CASE
            WHEN raw_table IS NULL THEN NULL
            WHEN kind = 'NULL' THEN avro_type LIKE '%null%'
            WHEN avro_type LIKE '%string%' THEN kind = 'VARCHAR'
            WHEN avro_type LIKE '%double%' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN avro_type LIKE '%long%' THEN kind LIKE '%BIGINT' AND try_cast(payload ->> field_name AS BIGINT) IS NOT NULL
            ELSE kind LIKE '%BIGINT' AND try_cast(payload ->> field_name AS INTEGER) IS NOT NULL
        END AS fits
    FROM declared
    LEFT JOIN (SELECT raw_table, try_cast(record_value AS JSON) AS payload FROM all_raw_rows) ON raw_table = 'raw_' || feed
)
SELECT
    feed, field_name,
    count(*) FILTER (fits) AS ok_rows,
    count(*) FILTER (NOT fits AND kind = 'NULL') AS missing_rows,
    count(*) FILTER (NOT fits AND kind <> 'NULL') AS wrong_type_rows
FROM verdicts
GROUP BY feed, field_name
