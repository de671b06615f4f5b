-- uses: keyed_ad_rows
-- Each key as the last of three runs that reached back to its day saw it.
WITH runs(last_run, seen_until, stored_until) AS (
    VALUES (1, TIMESTAMP '2024-05-01', TIMESTAMP '-infinity'), (2, '2024-09-01', '2024-05-01'), (3, 'infinity', '2024-09-01')
),
reach_of_runs AS (
    SELECT *, (SELECT max(ad_date) - 8 FROM keyed_ad_rows WHERE loaded_at < stored_until) AS settled_until FROM runs
)
SELECT
    ad_date, platform, campaign_id, ad_set_id, campaign_name, ad_set_name,
    impressions, clicks, cost, conversions, conversion_value, reach, extracted_at, last_run
FROM keyed_ad_rows
JOIN reach_of_runs ON loaded_at < seen_until AND (settled_until IS NULL OR ad_date > settled_until)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ad_date, platform, campaign_id, ad_set_id
    ORDER BY last_run DESC, extracted_at DESC NULLS LAST, loaded_at DESC, kafka_offset DESC, kafka_partition DESC
)
