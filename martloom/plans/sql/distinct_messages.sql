-- uses: listed_topics
-- Each topic message once, with its raw table and its parsed value.
SELECT *, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS payload
FROM (SELECT DISTINCT * FROM topic_messages) LEFT JOIN listed_topics USING (kafka_topic)
