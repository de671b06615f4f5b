-- uses: attribution_latest_extract
-- Traffic by month and channel with subtotals.
SELECT
    ['month_channel', 'month', 'channel', 'total'][1 + grouping(session_month, channel_group)] AS grain,
    session_month, channel_group,
    ifnull(sum(COLUMNS(['sessions', 'pageviews', 'conversions'])), 0)::BIGINT,
    if(sum(sessions) > 0, 100 * ifnull(sum(conversions), 0) / sum(sessions), 0) AS conversion_rate,
    sum(bounce_rate * sessions) FILTER (sessions > 0)
        / sum(sessions) FILTER (sessions > 0 AND bounce_rate IS NOT NULL) AS weighted_bounce_rate
FROM (SELECT *, date_trunc('month', session_date)::DATE AS session_month FROM attribution_latest_extract)
GROUP BY CUBE (session_month, channel_group)
HAVING count(*) > 0
