-- Every raw customer row, typed.
SELECT
    payload ->> 'customer_id' AS customer_id,
    payload ->> 'email' AS email,
    payload ->> 'first_name' AS first_name,
    payload ->> 'last_name' AS last_name,
    payload ->> 'company' AS company,
    payload ->> 'industry' AS industry,
    payload ->> 'segment' AS segment,
    payload ->> 'lifecycle_stage' AS lifecycle_stage,
    payload ->> 'lead_source' AS lead_source,
    CASE WHEN json_type(payload, 'created_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'created_at')::BIGINT)
         ELSE try_cast(payload ->> 'created_at' AS TIMESTAMP) END AS created_at,
    CASE WHEN json_type(payload, 'updated_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'updated_at')::BIGINT)
         ELSE try_cast(payload ->> 'updated_at' AS TIMESTAMP) END AS updated_at,
    (payload ->> '__deleted') IS NOT DISTINCT FROM 'true' AS deleted,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_crm_customers)
