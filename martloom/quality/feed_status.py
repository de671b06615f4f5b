"""Ingestion monitoring for the raw tables: CDC activity, message backlog and schema usage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.feeds import CHANGE_TOPICS, METRIC_TOPICS, RAW_TABLE_BY_TOPIC
from martloom.folders import materialize_as_table
from martloom.functions.payloads import is_json, with_pushdown_barrier
from martloom.operators.joins import lookup_join, union_with_label, union_all
from martloom.sinks.raw_zone import target_table
from martloom.sources import change_log
from martloom.sources.avro_messages import frame_schema_id
from martloom.sources.record_schemas import SchemaCatalog

_OPERATIONS = {
    "snapshot_reads": change_log.SNAPSHOT_READ,
    "inserts": change_log.INSERT,
    "updates": change_log.UPDATE,
    "deletes": change_log.DELETE,
}
_PARTITION_KEY = ("raw_table", "kafka_partition")
_COMPATIBILITY_SCHEMA = (
    "kafka_topic string, schema_id bigint, schema_version int, unreadable_fields string"
)


def capture_activity(envelopes: DataFrame) -> DataFrame:
    """Count distinct CDC envelopes by operation for each source table, and report its latest captured position.

    ``unusable`` counts the malformed envelopes that are skipped during unwrapping. A table that is not
    ``listed`` is skipped entirely during unwrapping.
    """
    changes = change_log.with_change(
        envelopes.withColumn("is_tombstone", F.col("envelope").isNull())
    )
    op = F.when(F.col("change.row").isNotNull(), F.col("change.op")).alias("op")
    distinct_changes = changes.select(
        *change_log.CHANGE_ID, "source_table", "captured_at", "is_tombstone", op
    ).distinct()
    return distinct_changes.groupBy("source_name", "source_table").agg(
        change_log.change_topic().isin(*CHANGE_TOPICS).alias("listed"),
        *(
            F.count_if(F.col("op") == op_code).alias(name)
            for name, op_code in _OPERATIONS.items()
        ),
        F.count_if("is_tombstone").alias("tombstones"),
        F.count_if(F.expr("op IS NULL AND NOT is_tombstone")).alias("unusable"),
        F.max("log_position").alias("last_log_position"),
        F.max("captured_at").alias("last_captured_at"),
    )


def backlog_by_partition(
    messages: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count distinct pending messages above each partition's highest landed offset, with the oldest message time.

    Tombstones and invalid JSON never land, so they are excluded. Only payloads above that offset are validated.
    """
    raw_by_partition = union_with_label(raw_tables, "raw_table").groupBy(
        *_PARTITION_KEY
    )
    max_offsets = materialize_as_table(
        raw_by_partition.agg(F.max("kafka_offset").alias("landed_through"))
    )
    routable = messages.filter(
        F.col("kafka_topic").isin(*RAW_TABLE_BY_TOPIC)
        & F.col("message_value").isNotNull()
    )
    with_max_offset = lookup_join(
        routable.withColumn("raw_table", target_table()), max_offsets, _PARTITION_KEY
    )
    new_messages = with_max_offset.filter(
        "landed_through IS NULL OR kafka_offset > landed_through"
    )
    pending = with_pushdown_barrier(
        new_messages, "landable", is_json("message_value")
    ).filter("landable")
    by_partition = union_all([max_offsets, pending]).groupBy(*_PARTITION_KEY)
    return by_partition.agg(
        F.max("landed_through").alias("landed_through"),
        F.count_distinct("kafka_offset").alias("waiting_messages"),
        F.min("message_time").alias("waiting_since"),
    )


def schema_usage(
    messages: DataFrame, catalog: SchemaCatalog, reader_version: int
) -> DataFrame:
    """Count distinct framed messages per topic and schema ID, and flag whether ``reader_version`` is ``compatible``.

    ``unreadable_fields`` lists the reader fields that cannot be resolved from the writer schema. If either
    schema is not registered for the topic, it is null and ``compatible`` is false.
    """
    usage = (
        messages.withColumn("schema_id", frame_schema_id("message_value"))
        .groupBy("kafka_topic", "schema_id")
        .agg(
            F.count_distinct("kafka_partition", "kafka_offset").alias("messages"),
            F.min("message_time").alias("first_seen"),
            F.max("message_time").alias("last_seen"),
        )
        .dropna(subset="schema_id")
    )
    compatibility_rows = [
        (
            topic,
            writer_schema.schema_id,
            writer_schema.version,
            ", ".join(reader_schema.unreadable_fields(writer_schema)),
        )
        for topic in METRIC_TOPICS
        if (reader_schema := catalog.for_topic(topic, reader_version))
        for writer_schema in catalog.schemas
        if writer_schema.subject == reader_schema.subject
    ]
    # Safe to broadcast: there is at most one row per schema, and the catalog caps the number of schemas.
    compatibility = F.broadcast(
        messages.sparkSession.createDataFrame(compatibility_rows, _COMPATIBILITY_SCHEMA)
    )
    joined = usage.join(compatibility, ["kafka_topic", "schema_id"], "left")
    return joined.withColumn("compatible", F.col("unreadable_fields").eqNullSafe(""))
