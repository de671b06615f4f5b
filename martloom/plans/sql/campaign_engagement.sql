-- uses: response_rows
-- Response figures per customer.
SELECT
    customer_id, count(*) AS campaign_responses, count(DISTINCT campaign_id) AS campaigns_engaged,
    max(responded_at) AS last_campaign_response
FROM response_rows
GROUP BY customer_id
