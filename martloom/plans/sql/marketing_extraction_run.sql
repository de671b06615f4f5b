-- uses: extract_ga_sessions, extract_google_ads, extract_fb_ads
-- What became of each pull.
WITH published AS (
    SELECT 'ga_sessions' AS feed, pull_id, count(*) AS messages FROM extract_ga_sessions GROUP BY ALL
    UNION ALL SELECT 'google_ads', pull_id, count(*) FROM extract_google_ads GROUP BY ALL
    UNION ALL SELECT 'fb_ads', pull_id, count(*) FROM extract_fb_ads GROUP BY ALL
)
SELECT
    feed, pull_id, count(*) AS attempts,
    if(bool_or(accepted), 'published', 'failed') AS status,
    if(bool_or(accepted), NULL, arg_max(outcome, attempt)) AS error,
    ifnull(max(messages), 0) AS records_published,
    ifnull(max(records) FILTER (accepted), 0) - records_published AS records_outside_window
FROM api_attempt_outcomes LEFT JOIN published USING (feed, pull_id)
GROUP BY feed, pull_id
