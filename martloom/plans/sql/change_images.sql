-- uses: listed_topics
-- The row image of each distinct, usable change of a captured table.
SELECT source_name, log_position, kafka_topic, record_key, op, op = 'd' AS deleted, captured_at, image
FROM (
    SELECT DISTINCT
        *,
        source_name || '.' || source_table AS kafka_topic,
        CASE WHEN json_valid(envelope) THEN envelope::JSON END AS parsed,
        parsed ->> 'op' AS op,
        CASE WHEN op = 'd' THEN parsed -> 'before' WHEN op IN ('r', 'c', 'u') THEN parsed -> 'after' END AS image
    FROM cdc_envelopes
)
JOIN listed_topics USING (kafka_topic)
WHERE is_change AND json_type(image) = 'OBJECT'
