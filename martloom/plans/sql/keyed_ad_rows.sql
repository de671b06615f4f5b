-- uses: ad_rows
-- The ad records that have a day, a campaign and an ad set.
SELECT * FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_set_id IS NOT NULL
