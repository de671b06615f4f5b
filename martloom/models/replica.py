"""Typed replica of a source table, maintained through change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import TOPIC_BY_RAW_TABLE, get_payload_fields
from martloom.functions.payloads import read_payload
from martloom.operators.latest import latest_per_key
from martloom.sinks.tables import KeyedTable
from martloom.sources.change_log import SNAPSHOT_READ

# Changes take precedence over snapshot reads, since a snapshot may be logged after changes it does not reflect.
_PRECEDENCE = ("is_change", "log_position")


class Replica:
    """CDC replica that retains log positions and tombstones to handle late, duplicate and out-of-order changes."""

    def __init__(self, spark: SparkSession, path: str, raw_table: str, key: str):
        self._raw_table, self._key = raw_table, key
        self._table = KeyedTable(spark, path, [key], newest_by=_PRECEDENCE)

    def load_snapshot(self, messages: DataFrame) -> None:
        """Merge the snapshot reads from unwrapped ``messages``."""
        self._merge(messages.filter(F.col("op") == SNAPSHOT_READ))

    def apply_changes(self, messages: DataFrame) -> None:
        """Merge the inserts, updates and deletes from unwrapped ``messages``."""
        self._merge(messages.filter(F.col("op") != SNAPSHOT_READ))

    def read(self) -> DataFrame:
        active_rows = self._table.read().filter(~F.col("deleted"))
        return active_rows.select(
            *get_payload_fields(self._raw_table),
            F.col("op").alias("last_op"),
            "log_position"
        )

    def _merge(self, messages: DataFrame) -> None:
        topic_messages = messages.filter(
            F.col("kafka_topic") == TOPIC_BY_RAW_TABLE[self._raw_table]
        )
        parsed = (
            read_payload(
                topic_messages,
                get_payload_fields(self._raw_table),
                source="message_value",
                keep=["op", "log_position"],
            )
            .dropna(subset=self._key)
            .withColumn("is_change", F.col("op") != SNAPSHOT_READ)
            .drop("is_object")
        )
        self._table.upsert(latest_per_key(parsed, [self._key], _PRECEDENCE))
