-- uses: ad_rows
-- The ad records that three successive loads take, each beyond the latest day of those before.
WITH first_load AS (SELECT * FROM ad_rows WHERE loaded_at < '2024-05-01'),
first_mark AS (SELECT max(ad_date) FROM first_load),
second_load AS (
    SELECT * FROM first_load WHERE (FROM first_mark) IS NOT NULL
    UNION ALL
    SELECT * FROM ad_rows WHERE loaded_at < '2024-09-01' AND ((FROM first_mark) IS NULL OR ad_date > (FROM first_mark))
),
second_mark AS (SELECT max(ad_date) FROM second_load)
SELECT * FROM second_load WHERE (FROM second_mark) IS NOT NULL
UNION ALL
SELECT * FROM ad_rows WHERE (FROM second_mark) IS NULL OR ad_date > (FROM second_mark)
