-- uses: channel_rows
-- The newest pull of each day, source, medium and campaign.
SELECT
    session_date, source, medium, campaign, channel_group, sessions, users, new_users, pageviews,
    bounce_rate, conversions, extracted_at
FROM channel_rows
WHERE session_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_date, source, medium, campaign
    ORDER BY extracted_at DESC NULLS LAST, loaded_at DESC, kafka_offset DESC, kafka_partition DESC
)
