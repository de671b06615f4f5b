"""Group each visitor's page views into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.feeds import MESSAGE_ID, PAGE_VIEW_FIELDS, TOPIC_BY_RAW_TABLE
from martloom.functions.payloads import read_payload
from martloom.functions.times import instant, time_bucket_index
from martloom.sinks.message_log import MessageLog
from martloom.sinks.tables import REMOVED, KeyedTable
from martloom.streaming.job import StreamJob, week_partitioning, week_of

SESSION_GAP = timedelta(minutes=30)

_PAGE_VIEWS = "raw_ecom_page_views"
_SESSION_COLUMNS = ("visitor_id", "session_start", "session_end")


def page_views(messages: DataFrame, **extra_fields: str) -> DataFrame:
    """Parse non-deleted page views that have a visitor and timestamp. ``extra_fields`` maps names to SQL types."""
    view_messages = messages.filter(
        F.col("kafka_topic") == TOPIC_BY_RAW_TABLE[_PAGE_VIEWS]
    )
    views = read_payload(
        view_messages,
        PAGE_VIEW_FIELDS | extra_fields,
        source="message_value",
        keep=MESSAGE_ID,
    )
    return views.filter(~F.col("deleted")).dropna(subset=list(PAGE_VIEW_FIELDS))


def sessionize(intervals: DataFrame, session_gap: timedelta) -> DataFrame:
    """Assign a ``session_no`` to each visitor's intervals, incrementing it after a gap longer than ``session_gap``."""
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        "session_start", "session_end"
    )
    active_until = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_pause", F.col("session_start") > active_until + session_gap
    )
    return flagged.withColumn(
        "session_no", F.count_if("after_pause").over(visitor_window)
    ).drop("after_pause")


class PageViewSessions(StreamJob):
    """Maintains sessions that a page view can extend or merge no matter how late it arrives.

    A visitor's views within one gap-sized time bucket always share a session, so they are pre-aggregated
    before sorting. Even a crawler then produces only a few dozen rows per day to merge.
    """

    name = "page_view_sessions"

    def __init__(
        self, spark: SparkSession, folder: str, session_gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, folder)
        self._pause = session_gap
        id_schema = "kafka_topic string, kafka_partition int, kafka_offset bigint"
        self._counted = MessageLog(
            spark, f"{folder}/counted_views", id_schema, "target", [_PAGE_VIEWS]
        )
        schema = "visitor_id string, session_start timestamp_ntz, session_end timestamp_ntz, page_views bigint"
        partitioning = week_partitioning("session_end")
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            _SESSION_COLUMNS,
            partition_by=partitioning,
            schema=schema,
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return page_views(stream).select(
            F.lit(_PAGE_VIEWS).alias("target"), *MESSAGE_ID, *PAGE_VIEW_FIELDS
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        with self._counted.unseen(batch) as new_views:
            views = self.keep(new_views)
            intervals = views.groupBy(
                "visitor_id", time_bucket_index("viewed_at", self._pause).alias("slot")
            ).agg(
                F.min("viewed_at").alias("session_start"),
                F.max("viewed_at").alias("session_end"),
                F.count("*").alias("page_views"),
                F.lit(False).alias("is_stored"),
            )
            stored = self._sessions_in_reach(views).withColumn("is_stored", F.lit(True))
            # Mark the views as counted last. The label prevents a replay from double-counting them.
            self._sessions.upsert(
                self._stitch(intervals.drop("slot").unionByName(stored)), label
            )
            self._counted.append(views)

    def _sessions_in_reach(self, views: DataFrame) -> DataFrame:
        min_viewed_at = (
            views.agg(F.min("viewed_at")).first()[0]
            if self._sessions.exists()
            else None
        )
        if min_viewed_at is None:
            return self._sessions.read().limit(0)
        cutoff = instant(min_viewed_at) - self._pause
        is_recent = (F.col("week") >= week_of(cutoff)) & (
            F.col("session_end") >= cutoff
        )
        return self._sessions.read(is_recent, views.select("visitor_id"))

    def _stitch(self, intervals: DataFrame) -> DataFrame:
        """Return upserts for sessions with new views, and deletes for the stored sessions they supersede."""
        sessionized = sessionize(intervals, self._pause)
        bounds = F.struct("session_start", "session_end")
        sessions = sessionized.groupBy("visitor_id", "session_no").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("page_views").alias("page_views"),
            F.collect_list(F.when(F.col("is_stored"), bounds)).alias("absorbed"),
            F.every("is_stored").alias("unchanged"),
        )
        all_bounds = F.array_union(F.array(bounds), "absorbed")
        changes = sessions.filter(~F.col("unchanged")).withColumn(
            "span", F.explode(all_bounds)
        )
        return changes.select(
            "visitor_id",
            "span.*",
            "page_views",
            (F.col("span") != bounds).alias(REMOVED),
        )

    def read(self) -> DataFrame:
        return self._sessions.read()
