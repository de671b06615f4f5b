-- uses: traffic_rows
-- Web-traffic records with their marketing channel: that of the matching rule with the lowest priority number.
WITH channel_rules(priority, field, value, channel) AS (
    VALUES
        (1, 'medium', 'cpc', 'paid_search'),
        (1, 'medium', 'ppc', 'paid_search'),
        (2, 'medium', 'paid_social', 'paid_social'),
        (2, 'source', 'facebook', 'paid_social'),
        (2, 'source', 'instagram', 'paid_social'),
        (2, 'source', 'linkedin', 'paid_social'),
        (3, 'medium', 'email', 'email'),
        (4, 'medium', 'organic', 'organic_search'),
        (5, 'medium', 'social', 'organic_social'),
        (6, 'medium', 'referral', 'referral'),
        (7, 'source', '(direct)', 'direct')
)
SELECT
    * RENAME (date AS session_date, goal_completions AS conversions),
    ifnull(
        (SELECT arg_min(channel, priority) FROM channel_rules WHERE value = if(field = 'medium', medium, source)),
        'other'
    ) AS channel_group
FROM traffic_rows
