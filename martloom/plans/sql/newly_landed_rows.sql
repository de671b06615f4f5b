-- uses: landable_messages, all_raw_rows
-- The landable messages that the raw tables do not hold yet.
SELECT * FROM landable_messages ANTI JOIN all_raw_rows USING (raw_table, kafka_partition, kafka_offset)
