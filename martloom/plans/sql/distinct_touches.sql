-- uses: response_rows
-- The distinct responses that have a customer, a campaign and a time.
SELECT DISTINCT customer_id, campaign_id, responded_at
FROM response_rows
WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND responded_at IS NOT NULL
