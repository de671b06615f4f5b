-- uses: api_attempt_outcomes
-- The records of accepted attempts that lie inside the extraction window.
SELECT
    record.* EXCLUDE (feed, attempt, sound),
    started_at AS extracted_at
FROM facebook_api_records record
JOIN api_attempt_outcomes USING (feed, pull_id, attempt)
WHERE accepted AND started_at::DATE - try_strptime(date, ['%Y-%m-%d', '%Y%m%d'])::DATE BETWEEN 1 AND 8
