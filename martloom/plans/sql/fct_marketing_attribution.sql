-- uses: channel_rows
-- Daily traffic per source, medium and campaign. Ratios are rounded in whole-number arithmetic.
SELECT
    session_date, source, medium, campaign, channel_group,
    s::BIGINT AS sessions, u::BIGINT AS users, n::BIGINT AS new_users, p::BIGINT AS pageviews,
    bounce AS avg_bounce_rate, duration AS avg_session_duration, c::BIGINT AS conversions,
    CASE WHEN s > 0 THEN sign(c) * ((2000000 * abs(c) + s) // (2 * s)) / 10000 ELSE 0 END AS conversion_rate,
    CASE WHEN u > 0 THEN sign(s) * ((200 * abs(s) + u) // (2 * u)) / 100 ELSE 0 END AS sessions_per_user,
    CASE WHEN s > 0 THEN sign(p) * ((200 * abs(p) + s) // (2 * s)) / 100 ELSE 0 END AS pages_per_session
FROM (
    SELECT
        session_date, source, medium, campaign, channel_group,
        sum(sessions) AS s, sum(users) AS u, sum(new_users) AS n, sum(pageviews) AS p, sum(conversions) AS c,
        avg(bounce_rate) AS bounce, avg(avg_session_duration) AS duration
    FROM channel_rows
    GROUP BY ALL
)
