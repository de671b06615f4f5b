-- uses: snap_crm_customers
-- The snapshot versions in force at three moments.
SELECT as_of, customer_id, email, segment, lifecycle_stage, valid_from, valid_to
FROM unnest(['2024-03-01', '2024-06-01', '2024-12-01']::TIMESTAMP[]) AS moments(as_of)
JOIN snap_crm_customers ON valid_from <= as_of AND as_of < ifnull(valid_to, 'infinity')
