-- uses: listed_topics
-- The distinct envelopes of each source table by kind, and the newest of them.
SELECT
    source_name, source_table,
    source_name || '.' || source_table IN (SELECT kafka_topic FROM listed_topics WHERE is_change) AS listed,
    count(*) FILTER (usable AND op = 'r') AS snapshot_reads,
    count(*) FILTER (usable AND op = 'c') AS inserts,
    count(*) FILTER (usable AND op = 'u') AS updates,
    count(*) FILTER (usable AND op = 'd') AS deletes,
    count(*) FILTER (envelope IS NULL) AS tombstones,
    count(*) FILTER (envelope IS NOT NULL AND NOT usable) AS unusable,
    max(log_position) AS last_log_position,
    max(captured_at) AS last_captured_at
FROM (
    SELECT DISTINCT
        *,
        CASE WHEN json_valid(envelope) THEN envelope::JSON END AS parsed,
        parsed ->> 'op' AS op,
        CASE WHEN op = 'd' THEN parsed -> 'before' WHEN op IN ('r', 'c', 'u') THEN parsed -> 'after' END AS image,
        json_type(image) IS NOT DISTINCT FROM 'OBJECT' AS usable
    FROM cdc_envelopes
)
GROUP BY source_name, source_table
