-- uses: distinct_messages, distinct_touches, purchase_last_touch
-- CRM campaigns with their newest entry, their responses and the purchases credited to them.
WITH entries AS (
    SELECT payload ->> 'campaign_id' AS campaign_id, payload
    FROM distinct_messages
    WHERE raw_table = 'raw_crm_campaigns'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY campaign_id ORDER BY message_time DESC, kafka_offset DESC, kafka_partition DESC
    )
),
reach AS (SELECT campaign_id, count(*) AS touched, count(DISTINCT customer_id) AS people FROM distinct_touches GROUP BY ALL),
sales AS (SELECT campaign_id, count(*) AS credited, sum(total_amount) AS amount FROM purchase_last_touch GROUP BY ALL)
SELECT
    campaign_id, payload ->> 'name' AS name, payload ->> 'status' AS status,
    try_cast(payload ->> 'budget' AS DECIMAL(12, 2)) AS budget,
    (payload ->> '__deleted') IS NOT DISTINCT FROM 'true' AS deleted,
    ifnull(touched, 0) AS touches, ifnull(people, 0) AS responders, ifnull(credited, 0) AS purchases,
    ifnull(amount, 0)::DECIMAL(18, 2) AS revenue,
    CASE WHEN budget > 0 THEN 100 * (revenue - budget)::DOUBLE / budget END AS roi_pct
FROM entries FULL JOIN (FROM reach LEFT JOIN sales USING (campaign_id)) USING (campaign_id)
WHERE campaign_id IS NOT NULL
