"""Jobs that ingest topic messages into the raw tables and maintain those tables."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martloom.concurrency import gather_results
from martloom.feeds import MODELLED_TABLES, RAW_TABLE_BY_TOPIC
from martloom.folders import resolve_output_folder
from martloom.models import erasure
from martloom.operators.joins import union_with_label, union_all
from martloom.quality import offsets
from martloom.quality.feed_status import backlog_by_partition
from martloom.sinks.raw_zone import RAW_TABLES, rejected_messages
from martloom.sinks.tables import rebuild
from martloom.sources.avro_messages import as_json_messages
from martloom.sources.broker import stream_topics
from martloom.sources.record_schemas import read_catalog
from martloom.sources.tables import (
    InputTable,
    list_existing_tables,
    read_table,
    read_tables,
)
from martloom.streaming.landing import Landing

log = logging.getLogger(__name__)


def raw_landing_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Stream the eleven topics into their raw tables exactly once and return those tables.

    Unlisted topics and tombstones are dropped, and invalid JSON goes to a dead-letter table. Progress is
    checkpointed after each micro-batch of at most ``batch_rows`` rows, and later runs resume from the checkpoint.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{Landing.name}"
    return Landing(spark, folder).catch_up(
        InputTable(spark, data_dir, "topic_messages"), batch_rows
    )


def avro_landing_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Stream framed Avro topics into their raw tables as JSON, quarantining undecodable messages.

    The output matches ``raw_landing_stream``, so staging is independent of the serialization format.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/avro_landing"
    decode = partial(as_json_messages, catalog=read_catalog(spark, data_dir))
    return Landing(spark, folder).catch_up(
        InputTable(spark, data_dir, "avro_messages"), batch_rows, prepare=decode
    )


def broker_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    servers: str,
    output_dir: str,
    avro: bool = True,
    batch_rows: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest the eleven topics from Kafka until caught up, or continuously with ``every`` as the trigger interval.

    With ``avro``, topics that have a record schema in ``data_dir`` are decoded using that schema. They share a
    separate subscription, to which ``batch_rows`` applies independently.
    """
    subscribe = partial(stream_topics, spark, servers, batch_rows=batch_rows)
    catalog = read_catalog(spark, data_dir) if avro else None
    avro_topics = [
        topic for topic in RAW_TABLE_BY_TOPIC if catalog and catalog.has_topic(topic)
    ]
    streams = (
        [as_json_messages(subscribe(avro_topics, value_type="binary"), catalog)]
        if avro_topics
        else []
    )
    if json_topics := [
        topic for topic in RAW_TABLE_BY_TOPIC if topic not in avro_topics
    ]:
        streams.append(subscribe(json_topics))
    return Landing(spark, f"{output_dir}/{Landing.name}").run(union_all(streams), every)


def raw_landing_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
    restart_after: int | None = 1,
) -> DataFrame:
    """Ingest the backlog on top of existing raw tables after checkpoint loss, and reconcile row counts per table.

    The job stops after ``restart_after`` batches and resumes from its new checkpoint, validating the checkpoint
    before the rest of the backlog depends on it. Without ``batch_rows``, it restarts halfway through.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{Landing.name}"
    existing_tables = read_tables(spark, data_dir, MODELLED_TABLES)
    backlog = InputTable(spark, data_dir, "topic_messages")
    landing = Landing(spark, folder, existing_tables)
    before_df = landing.zone.own_rows()
    if restart_after:
        landing.catch_up(
            backlog,
            batch_rows or backlog.read().count() // (2 * restart_after) + 1,
            restart_after,
        )
    landing.catch_up(backlog, batch_rows)
    after_df = landing.zone.own_rows()
    return offsets.reconcile_landing(
        union_with_label(existing_tables, "raw_table"),
        before_df,
        after_df,
        backlog.read(),
        landing.landed,
    )


def landing_dead_letters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every message rejected by the sink, with its rejection reason, so it can be repaired and replayed.

    One row per distinct message. The reason is unlisted_topic, tombstone or invalid_json.
    """
    rejected_df = rejected_messages(read_table(spark, data_dir, "topic_messages"))
    stored_df = rebuild(
        rejected_df, f"{resolve_output_folder(spark, output_dir)}/rejected_messages"
    )
    log.info(
        "Messages not landed: %s", dict(stored_df.groupBy("reason").count().collect())
    )
    return stored_df


def raw_table_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw tables by message, write each to its own folder, and read them back.

    At-least-once delivery produces duplicates, which inflate every sum. The first copy is kept. The input
    tables are not modified, and ``<output_dir>/compacted`` can replace them as an input folder.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/compacted"
    rewrite_tasks = {
        name: partial(rebuild, offsets.deduplicate_messages(raw_df), f"{folder}/{name}")
        for name, raw_df in read_tables(spark, data_dir, MODELLED_TABLES).items()
    }
    return union_with_label(gather_results(spark, rewrite_tasks), "raw_table")


def customer_erasure(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the raw tables without the customers deleted in the CRM, and return the remaining rows.

    Their record versions and campaign responses are removed, and their email addresses are redacted from orders,
    which are flagged as ``masked``. The input tables are not modified; output is written to ``<output_dir>/erased``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/erased"

    def rewrite_table(name: str, flagged_df: DataFrame) -> DataFrame:
        observation = Observation()
        observed_df = flagged_df.observe(
            observation, F.count_if("erased").alias("rows")
        )
        stored_df = rebuild(
            erasure.apply_erasure(observed_df, name), f"{folder}/{name}"
        )
        log.info(
            "%s %d rows of %s.",
            "Masked" if name == "raw_ecom_orders" else "Removed",
            observation.get["rows"],
            name,
        )
        return stored_df

    flagged_tables = erasure.mark_erased(
        read_tables(spark, data_dir, erasure.PERSON_FIELDS)
    )
    rewrite_tasks = {
        name: partial(rewrite_table, name, flagged_df)
        for name, flagged_df in flagged_tables.items()
    }
    return union_with_label(gather_results(spark, rewrite_tasks), "raw_table")


def landing_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing messages by detecting offset gaps in each raw table.

    One row per gap, with its bounds and the load time of the next message. These ranges can be replayed from
    the broker.
    """
    return offsets.find_offset_gaps(
        union_with_label(read_tables(spark, data_dir, MODELLED_TABLES), "raw_table")
    )


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag: how many messages are pending in each topic partition, and since when.

    One row per raw table and partition. Gaps below the highest ingested offset are reported by
    ``landing_offset_audit`` instead.
    """
    raw_tables = read_tables(
        spark, data_dir, list_existing_tables(spark, data_dir, RAW_TABLES)
    )
    return backlog_by_partition(
        read_table(spark, data_dir, "topic_messages"), raw_tables
    )
