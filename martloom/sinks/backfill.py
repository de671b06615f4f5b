"""Backfill the raw tables from a bulk snapshot of the source tables, then catch up from the change log."""

import hashlib
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import CHANGE_TOPICS, DELETE_FLAG, LOAD_ORDER, PRIMARY_KEYS
from martloom.functions.payloads import read_payload
from martloom.operators.joins import union_all
from martloom.operators.latest import latest_per_key
from martloom.sinks.raw_zone import RawZone
from martloom.sinks.tables import Table
from martloom.sinks.topics import row_index_in_partition
from martloom.sources.change_log import SNAPSHOT_READ, unwrap_changes

# Changes use their log position as the offset. Positions are byte addresses, so offset blocks must be much wider.
LOG_BYTES_PER_BLOCK = 2**36
# Kafka partitions for the log's change events and snapshot read events. Bulk snapshots use negative partitions.
_CHANGES, _LOGGED_READS = 0, 1
_PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def as_messages(changes: DataFrame) -> DataFrame:
    """Convert unwrapped changes to topic messages, encoding their ordering in the partition and offset."""
    partition = F.when(F.col("op") == SNAPSHOT_READ, _LOGGED_READS).otherwise(_CHANGES)
    column_mapping = {
        "log_position": "kafka_offset",
        "record_key": "message_key",
        "captured_at": "message_time",
    }
    renamed = changes.withColumnsRenamed(column_mapping)
    return renamed.select(
        "kafka_topic",
        partition.alias("kafka_partition"),
        "message_value",
        *column_mapping.values(),
    )


class Backfill:
    """A raw zone that is initialized or re-synced from a snapshot of the source tables.

    Each source's log position is recorded before its tables are read. The snapshot includes every change up
    to that position, and the change log supplies the later ones. Replaying a change that the snapshot already
    includes is safe, because each change carries the full row.

    Changes may land out of order, so models that read this zone must rank them by :meth:`change_order`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.zone = RawZone(
            spark, f"{folder}/raw", offsets_per_block=LOG_BYTES_PER_BLOCK
        )
        self.zone.create_missing_tables()
        schema = (
            "kafka_topic string, message_key string, message_value string, "
            "log_position bigint, kafka_partition int, kafka_offset bigint"
        )
        self._reads = Table(spark, f"{folder}/snapshot_reads", schema=schema)

    def load_snapshot(
        self, tables: Mapping[str, DataFrame], positions: Mapping[str, int]
    ) -> Counter[str]:
        """Land ``tables``, keyed by topic, as of their sources' log ``positions``. Return row counts by raw table.

        The snapshot is persisted before landing, so a rerun does not query the source databases again. A
        re-sync emits deletes for previously landed rows that no longer exist in the source.
        """
        position_by_topic = {
            topic: positions[topic.partition(".")[0]] for topic in tables
        }
        messages = union_all(
            self._snapshot_messages(topic, df).withColumn(
                "log_position", F.lit(position_by_topic[topic]).cast("bigint")
            )
            for topic, df in tables.items()
        )
        # Give each read task its own negative partition number to avoid collisions with topic partitions.
        min_partition = self._reads.read().agg(F.min("kafka_partition")).first()[0] or 0
        kafka_columns = {
            "kafka_partition": min_partition - 1 - F.spark_partition_id(),
            "kafka_offset": row_index_in_partition(),
        }
        snapshot_id = hashlib.sha256(
            repr(sorted(position_by_topic.items())).encode()
        ).hexdigest()[:16]
        self._reads.append(messages.withColumns(kafka_columns), snapshot_id)
        return self.zone.land(
            self._reads.read().filter(
                F.col("log_position") == _position_for_topic(position_by_topic)
            )
        )

    def handover_positions(self) -> dict[str, int]:
        """Return the log position after which CDC must resume, for each topic with snapshot rows."""
        return dict(
            self._reads.read()
            .groupBy("kafka_topic")
            .agg(F.max("log_position"))
            .collect()
        )

    def follow_changes(self, envelopes: DataFrame) -> Counter[str]:
        """Land each captured change that is not covered by a snapshot, exactly once."""
        snapshot_position = _position_for_topic(self.handover_positions())
        changes = unwrap_changes(envelopes).filter(
            snapshot_position.isNull() | (F.col("log_position") > snapshot_position)
        )
        return self.zone.land(as_messages(changes))

    def change_order(self) -> list[Column]:
        """Return the sort keys that rank a source row's versions, with the highest log position as the latest.

        Bulk snapshot rows use their handover position. Snapshot read events from the log rank lowest, because
        they may be logged after changes that they do not include.
        """
        partition = F.col("kafka_partition")
        position = F.col("kafka_offset")
        partition_ranges = (
            self._reads.read()
            .groupBy("kafka_topic", "log_position")
            .agg(F.min(partition), F.max(partition))
        )
        for (
            _,
            snapshot_position,
            min_partition,
            max_partition,
        ) in partition_ranges.collect():
            position = F.when(
                partition.between(min_partition, max_partition), snapshot_position
            ).otherwise(position)
        return [partition != _LOGGED_READS, position, -partition]

    def inventory(self) -> DataFrame:
        """Return the snapshot, change and live row counts and the last log position for each CDC table."""
        is_change = F.col("kafka_partition") == _CHANGES
        landed = self.zone.rows().select(
            "raw_table", is_change.alias("is_change"), "kafka_offset"
        )
        live_keys = self.live_keys(list(CHANGE_TOPICS.values())).select(
            "raw_table", "primary_key"
        )
        table_names = landed.sparkSession.range(1).select(
            F.explode(F.lit(list(CHANGE_TOPICS.values()))).alias("raw_table")
        )
        by_table = union_all([table_names, landed, live_keys]).groupBy("raw_table")
        return by_table.agg(
            F.count_if(~F.col("is_change")).alias("snapshot_rows"),
            F.count_if("is_change").alias("change_rows"),
            F.count("primary_key").alias("live_rows"),
            F.max(F.when(F.col("is_change"), F.col("kafka_offset"))).alias(
                "last_log_position"
            ),
        )

    def live_keys(self, raw_tables: Sequence[str]) -> DataFrame:
        """Return ``raw_table``, ``primary_key`` (as a string) and ``record_key`` for each row not currently deleted."""
        key_fields = {PRIMARY_KEYS[name]: "string" for name in raw_tables}
        changes = read_payload(
            self.zone.rows(raw_tables),
            key_fields,
            keep=["raw_table", "record_key", *LOAD_ORDER],
        )
        primary_key = F.coalesce(
            *(
                F.when(F.col("raw_table") == name, F.col(PRIMARY_KEYS[name]))
                for name in raw_tables
            )
        )
        keyed_changes = changes.withColumn("primary_key", primary_key).dropna(
            subset="primary_key"
        )
        latest = latest_per_key(
            keyed_changes, ["raw_table", "primary_key"], self.change_order()
        )
        return latest.filter(~F.col("deleted")).select(
            "raw_table", "primary_key", "record_key"
        )

    def _snapshot_messages(self, topic: str, snapshot: DataFrame) -> DataFrame:
        raw_table = CHANGE_TOPICS[topic]
        primary_key = PRIMARY_KEYS[raw_table]

        def build_payload(*columns: str, deleted: str) -> Column:
            return F.to_json(
                F.struct(*columns, F.lit(deleted).alias(DELETE_FLAG)),
                _PAYLOAD_JSON_OPTIONS,
            )

        messages = snapshot.select(
            F.to_json(F.struct(primary_key)), build_payload("*", deleted="false")
        )
        if self._reads.exists():
            existing_keys = self.live_keys([raw_table]).withColumnRenamed(
                "primary_key", primary_key
            )
            deleted_keys = existing_keys.join(
                snapshot.select(F.col(primary_key).cast("string")),
                primary_key,
                "left_anti",
            )
            messages = messages.union(
                deleted_keys.select(
                    "record_key", build_payload(primary_key, deleted="true")
                )
            )
        return messages.toDF("message_key", "message_value").select(
            F.lit(topic).alias("kafka_topic"), "*"
        )


def backfill_and_follow(
    tables: Mapping[str, DataFrame],
    positions: Mapping[str, int],
    envelopes: DataFrame,
    folder: str,
) -> DataFrame:
    """Land a snapshot and the subsequent changes, and return this run's snapshot and change row counts per table."""
    spark = envelopes.sparkSession
    backfill = Backfill(spark, folder)
    snapshot_counts = backfill.load_snapshot(tables, positions)
    change_counts = backfill.follow_changes(envelopes)
    report_rows = [
        (
            topic,
            raw_table,
            positions[topic.partition(".")[0]],
            snapshot_counts[raw_table],
            change_counts[raw_table],
        )
        for topic, raw_table in CHANGE_TOPICS.items()
        if topic in tables
    ]
    schema = "kafka_topic string, raw_table string, handover_position bigint, snapshot_rows bigint, change_rows bigint"
    stored_counts = (
        backfill.zone.rows().groupBy("raw_table").agg(F.count("*").alias("stored_rows"))
    )
    return (
        spark.createDataFrame(report_rows, schema)
        .join(stored_counts, "raw_table", "left")
        .fillna(0, "stored_rows")
    )


def _position_for_topic(position_by_topic: Mapping[str, int]) -> Column:
    """Return the log position for each row's topic, or null if the topic is not in the mapping."""
    position = F.lit(None).cast("bigint")
    for topic, log_position in position_by_topic.items():
        position = F.when(F.col("kafka_topic") == topic, log_position).otherwise(
            position
        )
    return position
