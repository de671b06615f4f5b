-- uses: google_rows, facebook_rows
-- The records of both ad platforms under common names.
SELECT
    * EXCLUDE (cost_micros) RENAME (date AS ad_date, ad_group_id AS ad_set_id, ad_group_name AS ad_set_name),
    try_cast(round(cost_micros::DECIMAL(19, 0) * 0.000001, 2) AS DECIMAL(12, 2)) AS cost,
    'google_ads' AS platform
FROM google_rows
UNION ALL BY NAME
SELECT
    * RENAME (
        date AS ad_date, adset_id AS ad_set_id, adset_name AS ad_set_name,
        spend AS cost, actions AS conversions, action_values AS conversion_value
    ),
    'facebook_ads' AS platform
FROM facebook_rows
