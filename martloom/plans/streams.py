"""Streaming jobs that run until they have caught up with their input table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint. ``batch_rows`` limits the
micro-batch size and does not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession

from martloom.folders import resolve_output_folder
from martloom.sources.tables import InputTable
from martloom.streaming.activity import FeedGaps, HourlyChanges
from martloom.streaming.job import StreamJob
from martloom.streaming.landing import DistinctDeliveries
from martloom.streaming.order_matching import OrderItemMatches
from martloom.streaming.sessions import PageViewSessions
from martloom.streaming.state import CustomerHistory, LatestState
from martloom.streaming.totals import CampaignSpend, DailyRevenue


def _run_until_caught_up(
    job: type[StreamJob],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    batch_rows: int | None,
) -> DataFrame:
    folder = f"{resolve_output_folder(spark, output_dir)}/{job.name}"
    return job(spark, folder).catch_up(InputTable(spark, data_dir, table), batch_rows)


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Maintain the current state of every CDC source row, applying deletes.

    One row per topic and message key, from its latest message. A late-arriving older message neither overwrites
    the row nor restores a deleted one.
    """
    return _run_until_caught_up(
        LatestState, "topic_messages", spark, data_dir, output_dir, batch_rows
    )


def stream_dedupe_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once feed so that each message is emitted exactly once.

    The deduplication key is topic, partition and offset, with no limit on lateness. Unlisted topics and invalid
    values are not filtered out.
    """
    return _run_until_caught_up(
        DistinctDeliveries, "topic_messages", spark, data_dir, output_dir, batch_rows
    )


def stream_changes_per_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Count the change events per hour and source table.

    One row per CDC topic and clock hour, including a delete count. Late messages are counted by event time,
    and redeliveries are ignored.
    """
    return _run_until_caught_up(
        HourlyChanges, "topic_messages", spark, data_dir, output_dir, batch_rows
    )


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history, inserting late-arriving changes in the correct order.

    Once the job has caught up, the table equals ``customer_full_history``.
    """
    return _run_until_caught_up(
        CustomerHistory, "raw_crm_customers", spark, data_dir, output_dir, batch_rows
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Maintain completed-order revenue per day and channel, retracting orders that are later updated or deleted.

    Only an order's last loaded row is counted. A day and channel's row is removed when its last order is retracted.
    """
    return _run_until_caught_up(
        DailyRevenue, "raw_ecom_orders", spark, data_dir, output_dir, batch_rows
    )


def stream_order_item_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Left join order items to their order's messages within one hour, exposing unmatched items.

    One row per message pair, with the time difference in seconds. An unmatched item has a single row with a null
    order until a late match arrives.
    """
    return _run_until_caught_up(
        OrderItemMatches, "topic_messages", spark, data_dir, output_dir, batch_rows
    )


def stream_campaign_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Maintain spend and conversion value per campaign, replacing a day's metrics when it is re-extracted.

    One row per platform and campaign id, summing the latest extract of each day and ad set.
    """
    return _run_until_caught_up(
        CampaignSpend, "topic_messages", spark, data_dir, output_dir, batch_rows
    )


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Detect inactivity gaps in the CDC topics that exceed the warning or error threshold.

    One row per gap between consecutive messages: warn above one hour, error above six. A late message splits or
    removes the gap that it falls in.
    """
    return _run_until_caught_up(
        FeedGaps, "topic_messages", spark, data_dir, output_dir, batch_rows
    )


def stream_page_view_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Sessionize the shop's page views.

    One row per session, in which a visitor's consecutive views are at most 30 minutes apart. A late view can merge
    two sessions.
    """
    return _run_until_caught_up(
        PageViewSessions, "topic_messages", spark, data_dir, output_dir, batch_rows
    )
