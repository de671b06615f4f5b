"""Metrics for the marketing dashboard."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.arithmetic import (
    exact_sum,
    to_money,
    zero_if_null,
    rounded_ratio,
)
from martloom.functions.labels import VALUE_TIERS
from martloom.functions.times import instant
from martloom.operators.joins import union_all

# The change rate is averaged over this many hours.
RATE_WINDOW_HOURS = 24


def summarize_value_tiers(scores: DataFrame) -> DataFrame:
    """Return the record count and mean health score of each value tier, including empty tiers."""
    all_tiers = scores.sparkSession.range(1).select(
        F.explode(F.lit(list(VALUE_TIERS))).alias("value_tier")
    )
    customers = scores.select(
        "value_tier", "customer_health_score", F.lit(1).alias("customer")
    )
    return (
        union_all([customers, all_tiers])
        .groupBy("value_tier")
        .agg(
            F.count("customer").alias("customer_records"),
            F.avg("customer_health_score").alias("avg_health_score"),
        )
    )


def compute_headline_kpis(
    customers: DataFrame,
    change_tables: Iterable[DataFrame],
    ads: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row with the customer record count, changes per hour, and month-to-date ad spend and ROAS."""
    loaded_at = F.col("loaded_at")
    is_recent = (loaded_at >= instant(as_of - timedelta(hours=RATE_WINDOW_HOURS))) & (
        loaded_at < instant(as_of)
    )
    is_month_to_date = F.col("ad_date").between(
        as_of.date().replace(day=1), as_of.date()
    )
    facts = union_all(
        [
            customers.select(F.lit(1).alias("customer")),
            union_all(change_tables).filter(is_recent).select(F.lit(1).alias("change")),
            ads.filter(is_month_to_date).select("cost", "conversion_value"),
        ]
    )
    return facts.agg(
        F.count("customer").alias("customer_records"),
        (F.count("change") / RATE_WINDOW_HOURS).alias("changes_per_hour"),
        to_money(F.sum("cost")).alias("ad_spend_mtd"),
        rounded_ratio(zero_if_null(exact_sum("conversion_value")), F.sum("cost")).alias(
            "blended_roas"
        ),
    )


def get_top_campaigns(roi: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` campaigns by ROAS. Only those rows are moved to a single partition for ranking."""
    sort_order = [
        F.desc_nulls_last("roas"),
        F.asc_nulls_last("campaign_name"),
        F.asc_nulls_last("platform"),
    ]
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("roas_rank")
    return (
        roi.orderBy(*sort_order)
        .limit(top_n)
        .select(rank, "campaign_name", "platform", "roas", "performance_tier")
    )
