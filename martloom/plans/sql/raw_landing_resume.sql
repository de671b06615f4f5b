-- uses: newly_landed_rows
-- Each raw table's rows before and after the backlog is landed.
SELECT
    raw_table,
    (SELECT count(*) FROM all_raw_rows r WHERE r.raw_table = t.raw_table) AS rows_before,
    (
        SELECT count(*)
        FROM landable_messages m SEMI JOIN all_raw_rows USING (raw_table, kafka_partition, kafka_offset)
        WHERE m.raw_table = t.raw_table
    ) AS already_landed,
    (SELECT count(*) FROM newly_landed_rows n WHERE n.raw_table = t.raw_table) AS rows_appended,
    (
        SELECT count(*) FROM (FROM all_raw_rows UNION ALL BY NAME FROM newly_landed_rows) r WHERE r.raw_table = t.raw_table
    ) AS rows_after
FROM listed_topics t
