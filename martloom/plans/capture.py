"""Change data capture (CDC) jobs for the CRM and e-commerce databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import CHANGE_TOPICS, MESSAGE_ID, PRIMARY_KEYS
from martloom.folders import materialize, resolve_output_folder
from martloom.models.replica import Replica
from martloom.quality.feed_status import capture_activity
from martloom.sinks.avro_changes import AvroChangeTopics
from martloom.sinks.backfill import Backfill, backfill_and_follow
from martloom.sinks.tables import rebuild
from martloom.sources.avro_messages import as_json_messages, frame_body
from martloom.sources.change_log import unwrap_changes
from martloom.sources.databases import read_source_table
from martloom.sources.tables import read_table


def cdc_unwrap_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten CDC envelopes into messages, with deletes as flagged rows, and write them partitioned by topic.

    Returns one row per distinct change to a captured table. The message value is the full row as JSON, so a
    snapshot read acts as an insert.
    """
    messages_df = unwrap_changes(read_table(spark, data_dir, "cdc_envelopes"))
    return rebuild(
        messages_df,
        f"{resolve_output_folder(spark, output_dir)}/change_topics",
        ["kafka_topic"],
    )


def avro_change_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish changes from all eight source tables as framed Avro, then decode them into the landing zone.

    Returns one row per change, with its hex-encoded Avro record and the landed JSON. Each topic has one
    registered schema. Reruns are idempotent: no message is published or landed twice.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/avro_changes"
    topics = AvroChangeTopics(spark, path)
    landing_zone = Backfill(spark, path).zone
    topics.publish(unwrap_changes(read_table(spark, data_dir, "cdc_envelopes")))
    landing_zone.land(as_json_messages(topics.read(), topics.catalog))
    landed_df = landing_zone.rows().join(topics.read(), list(MESSAGE_ID))
    return landed_df.select(
        F.substring_index("kafka_topic", ".", 1).alias("source_name"),
        F.col("kafka_offset").alias("log_position"),
        "raw_table",
        "record_key",
        F.hex(frame_body("message_value")).alias("body_hex"),
        F.size(F.json_object_keys("record_value")).alias("filled_fields"),
        "record_value",
    )


def cdc_orders_replica(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a replica of the e-commerce orders table from its snapshot, then merge in all later changes.

    Returns one row per non-deleted order. Changes take precedence over the snapshot, and higher log positions
    over lower ones, so arrival order does not matter.
    """
    envelopes_df = read_table(spark, data_dir, "cdc_envelopes")
    messages_df = materialize(
        unwrap_changes(envelopes_df, {"ecommerce": ["ecommerce_source.orders"]})
    )
    replica = Replica(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/orders_replica",
        "raw_ecom_orders",
        "order_id",
    )
    replica.load_snapshot(messages_df)
    replica.apply_changes(messages_df)
    return replica.read()


def capture_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report captured event counts, invalid event counts and CDC progress for each source table.

    Returns one row per source table. Tables outside the allowlist are included because their changes are dropped.
    """
    return capture_activity(read_table(spark, data_dir, "cdc_envelopes"))


def source_database_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the eight change tables from the snapshot in the CDC log and the changes that follow it.

    Full row images are landed exactly once. Changes take precedence over snapshot reads, and higher log positions
    over lower ones, regardless of arrival order. Returns one row per table with its snapshot row, change and
    current source row counts, and the log position at which the feed resumes. ``database_backfill`` reads the
    snapshot from the databases instead.
    """
    backfill = Backfill(spark, f"{resolve_output_folder(spark, output_dir)}/backfill")
    backfill.follow_changes(read_table(spark, data_dir, "cdc_envelopes"))
    return backfill.inventory()


def database_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    crm_url: str,
    crm_position: int,
    ecommerce_url: str,
    ecommerce_position: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill from the eight source tables over JDBC, then apply the changes logged after the read.

    Record each database's log position before the read. Rerunning with later positions resyncs the raw tables
    and emits deletes for rows no longer in the source. Returns one row per table summarizing what was landed.
    """
    urls = {"crm": crm_url, "ecommerce": ecommerce_url}
    tables = {}
    for topic, raw_table in CHANGE_TOPICS.items():
        source, _, table = topic.partition(".")
        tables[topic] = read_source_table(
            spark, urls[source], table, PRIMARY_KEYS[raw_table]
        )
    positions = {"crm": crm_position, "ecommerce": ecommerce_position}
    envelopes_df = read_table(spark, data_dir, "cdc_envelopes")
    return backfill_and_follow(
        tables,
        positions,
        envelopes_df,
        f"{resolve_output_folder(spark, output_dir)}/backfill",
    )
