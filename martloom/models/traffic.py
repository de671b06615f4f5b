"""Web traffic and conversions by marketing channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.arithmetic import rounded_ratio
from martloom.functions.labels import channel_group
from martloom.models.ads import PULL_ORDER
from martloom.operators.latest import latest_per_key

TRAFFIC_KEY = ("session_date", "source", "medium", "campaign")
_VOLUME_METRICS = ("sessions", "users", "new_users", "pageviews")


def _channel() -> Column:
    return channel_group(F.col("source"), F.col("medium")).alias("channel_group")


def marketing_attribution(reports: DataFrame) -> DataFrame:
    """Build the attribution fact table with traffic, conversions and rates per date, source, medium and campaign."""
    measures = {
        **{name: F.sum(name) for name in _VOLUME_METRICS},
        "avg_bounce_rate": F.avg("bounce_rate"),
        "avg_session_duration": F.avg("avg_session_duration"),
        "conversions": F.sum("goal_completions"),
    }
    totals = reports.groupBy(*TRAFFIC_KEY).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    # The channel depends only on the grouping key, so derive it after aggregation to keep it out of the shuffle.
    return totals.select(
        *TRAFFIC_KEY,
        _channel(),
        *measures,
        rounded_ratio("conversions", "sessions", times=100, places=4).alias(
            "conversion_rate"
        ),
        rounded_ratio("sessions", "users").alias("sessions_per_user"),
        rounded_ratio("pageviews", "sessions").alias("pages_per_session"),
    )


def newest_pulls(reports: DataFrame) -> DataFrame:
    """Return the latest record for each date, source, medium and campaign."""
    return latest_per_key(
        reports.dropna(subset="session_date"), TRAFFIC_KEY, PULL_ORDER
    )


def get_latest_attribution(reports: DataFrame) -> DataFrame:
    """Return daily traffic with its channel, deduplicated to the latest pull."""
    conversions = F.col("goal_completions").alias("conversions")
    return newest_pulls(reports).select(
        *TRAFFIC_KEY,
        _channel(),
        *_VOLUME_METRICS,
        "bounce_rate",
        conversions,
        "extracted_at",
    )
