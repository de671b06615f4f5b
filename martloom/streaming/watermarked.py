"""Lightweight, watermark-based variants of two jobs, for feeds with bounded lateness.

State lives in Spark's state store and is evicted as the watermark advances, so they need no tables and can
write to any sink. Messages arriving more than ``lateness`` behind the latest event time may be dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.feeds import MESSAGE_ID
from martloom.functions.times import from_zoned, to_zoned
from martloom.streaming.activity import change_events


def _deduplicate_within_watermark(
    messages: DataFrame, lateness: timedelta
) -> DataFrame:
    with_event_time = messages.withColumn("event_time", to_zoned(F.col("message_time")))
    watermarked = with_event_time.withWatermark(
        "event_time", f"{lateness.total_seconds()} seconds"
    )
    return watermarked.dropDuplicatesWithinWatermark(list(MESSAGE_ID))


def distinct_deliveries(messages: DataFrame, lateness: timedelta) -> DataFrame:
    """Deduplicate redelivered messages within the watermark."""
    return _deduplicate_within_watermark(messages, lateness).drop("event_time")


def hourly_changes(messages: DataFrame, lateness: timedelta) -> DataFrame:
    """Count distinct change events per topic and clock hour as a streaming aggregation."""
    events = _deduplicate_within_watermark(change_events(messages), lateness)
    by_topic_hour = events.groupBy("kafka_topic", F.window("event_time", "1 hour"))
    counts = by_topic_hour.agg(
        F.count("*").alias("changes"), F.count_if("deleted").alias("deletes")
    )
    return counts.select(
        "kafka_topic",
        from_zoned(F.col("window.start")).alias("hour_start"),
        "changes",
        "deletes",
    )
