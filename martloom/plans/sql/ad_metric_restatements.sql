-- uses: keyed_ad_rows
-- Reports against their key's final report, by age.
WITH pulled AS (
    SELECT *
    FROM keyed_ad_rows
    WHERE cost IS NOT NULL AND conversions IS NOT NULL AND extracted_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ad_date, platform, campaign_id, ad_set_id, extracted_at
        ORDER BY loaded_at DESC, kafka_offset DESC, kafka_partition DESC
    )
),
compared AS (
    SELECT *, first_value(cost) OVER newest AS last_cost, first_value(conversions) OVER newest AS last_conversions
    FROM pulled
    WINDOW newest AS (PARTITION BY ad_date, platform, campaign_id, ad_set_id ORDER BY extracted_at DESC)
)
SELECT
    platform, (extracted_at::DATE - ad_date)::INTEGER AS age_days, count(*) AS reports,
    count(*) FILTER (cost <> last_cost OR conversions <> last_conversions) AS restated,
    sum(cost)::DECIMAL(18, 2) AS reported_cost, sum(last_cost)::DECIMAL(18, 2) AS final_cost,
    sum(conversions) AS reported_conversions, sum(last_conversions) AS final_conversions
FROM compared
GROUP BY ALL
