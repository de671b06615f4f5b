-- Every raw campaign response, typed.
SELECT
    payload ->> 'customer_id' AS customer_id,
    payload ->> 'campaign_id' AS campaign_id,
    CASE WHEN json_type(payload, 'responded_at') LIKE '%BIGINT' THEN make_timestamp((payload ->> 'responded_at')::BIGINT)
         ELSE try_cast(payload ->> 'responded_at' AS TIMESTAMP) END AS responded_at,
    (payload ->> '__deleted') IS NOT DISTINCT FROM 'true' AS deleted,
    loaded_at, kafka_offset, kafka_partition
FROM (SELECT *, try_cast(record_value AS JSON) AS payload FROM raw_crm_campaign_responses)
