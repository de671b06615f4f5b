"""Streaming jobs that monitor the change topics for event volume and feed gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.feeds import CHANGE_TOPICS, MESSAGE_ID
from martloom.functions.arithmetic import bit_mask
from martloom.functions.payloads import read_payload
from martloom.functions.times import (
    truncate_to_hour,
    seconds_between,
    time_bucket_index,
)
from martloom.quality.freshness import ERROR_AFTER, WARN_AFTER, freshness_status
from martloom.sinks.tables import KeyedTable, Table
from martloom.streaming.job import StreamJob, week_partitioning, week_partition_filter

_HOUR_KEY = ("kafka_topic", "hour_start")
_BITMAP_WORD_KEY = (*_HOUR_KEY, "kafka_partition", "offset_word")


def change_events(messages: DataFrame) -> DataFrame:
    """Return the ID, timestamp and delete flag of each change-topic message with a non-null value."""
    changes = messages.filter(
        F.col("kafka_topic").isin(*CHANGE_TOPICS) & F.col("message_value").isNotNull()
    )
    # A delete payload must contain "true" or a Unicode escape, so most messages can skip parsing.
    value = F.col("message_value")
    prefiltered = changes.withColumn(
        "record_value", F.when(value.contains("true") | value.contains("\\u"), value)
    )
    return read_payload(prefiltered, {}, keep=[*MESSAGE_ID, "message_time"]).drop(
        "is_object"
    )


class HourlyChanges(StreamJob):
    """Counts distinct change events per topic and clock hour.

    Counted offsets are tracked in a bitmap, with one 64-bit word per row. Setting a bit is idempotent, so
    redeliveries are deduplicated no matter how late they arrive, without storing the messages.
    """

    name = "hourly_changes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = KeyedTable(
            spark,
            f"{folder}/seen_offsets",
            _BITMAP_WORD_KEY,
            partition_by=week_partitioning("hour_start"),
        )
        schema = "kafka_topic string, hour_start timestamp_ntz, changes bigint, deletes bigint"
        self._counts = KeyedTable(spark, f"{folder}/counts", _HOUR_KEY, schema=schema)

    def select(self, stream: DataFrame) -> DataFrame:
        offset_mask = bit_mask("kafka_offset")
        return change_events(stream).select(
            "kafka_topic",
            truncate_to_hour("message_time").alias("hour_start"),
            "kafka_partition",
            F.shiftright("kafka_offset", 6).alias("offset_word"),
            offset_mask.alias("changes"),
            F.when(F.col("deleted"), offset_mask).otherwise(0).alias("deletes"),
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        bitmap_aggs = [F.bit_or(name).alias(name) for name in ("changes", "deletes")]
        bitmaps = self.keep(
            batch.groupBy(*_BITMAP_WORD_KEY).agg(
                *bitmap_aggs, F.lit(True).alias("in_batch")
            )
        )
        if self._seen.exists():
            stored = self._seen.read(
                week_partition_filter(bitmaps, "hour_start"), bitmaps.select(*_HOUR_KEY)
            )
            combined = bitmaps.unionByName(stored.withColumn("in_batch", F.lit(False)))
            bitmaps = self.keep(
                combined.groupBy(*_BITMAP_WORD_KEY).agg(
                    *bitmap_aggs, F.some("in_batch").alias("in_batch")
                )
            )
        count_aggs = [
            F.sum(F.bit_count(name)).alias(name) for name in ("changes", "deletes")
        ]
        self._counts.upsert(bitmaps.groupBy(*_HOUR_KEY).agg(*count_aggs), label)
        self._seen.upsert(bitmaps.filter("in_batch").drop("in_batch"), label)

    def read(self) -> DataFrame:
        return self._counts.read()


class FeedGaps(StreamJob):
    """Detects gaps longer than ``warn_after`` between the messages of a change topic.

    Such a gap cannot fit inside a time bucket of that length, so the state only needs the first and last
    message time per topic and bucket. It grows with elapsed time rather than with message volume.
    """

    name = "feed_silences"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warn_after: timedelta = WARN_AFTER,
        error_after: timedelta = ERROR_AFTER,
    ):
        super().__init__(spark, folder)
        self._warn_after = warn_after
        self._error_after = error_after
        schema = "kafka_topic string, silent_from timestamp_ntz, silent_until timestamp_ntz, severity string"
        self._slots = Table(spark, f"{folder}/slots")
        self._alerts = Table(spark, f"{folder}/alerts", schema=schema)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("kafka_topic").isin(*CHANGE_TOPICS)).select(
            "kafka_topic",
            time_bucket_index("message_time", self._warn_after).alias("slot"),
            F.col("message_time").alias("first_heard"),
            F.col("message_time").alias("last_heard"),
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        combined = (
            batch.unionByName(self._slots.read()) if self._slots.exists() else batch
        )
        time_bounds = F.min("first_heard").alias("first_heard"), F.max(
            "last_heard"
        ).alias("last_heard")
        self._slots.replace(
            combined.groupBy("kafka_topic", "slot").agg(*time_bounds), label
        )
        gaps = (
            self._slots.read()
            .select(
                "kafka_topic",
                F.lag("last_heard")
                .over(Window.partitionBy("kafka_topic").orderBy("slot"))
                .alias("silent_from"),
                F.col("first_heard").alias("silent_until"),
            )
            .dropna()
        )
        gap_seconds = seconds_between(F.col("silent_from"), F.col("silent_until"))
        classified = gaps.withColumn(
            "severity",
            freshness_status(gap_seconds, self._warn_after, self._error_after),
        )
        self._alerts.replace(classified.filter(F.col("severity") != "pass"), label)

    def read(self) -> DataFrame:
        return self._alerts.read()
