-- Each message once.
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, message_key, message_value, message_time
FROM topic_messages
