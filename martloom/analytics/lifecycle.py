"""Customer history analytics: stage transitions, point-in-time segment revenue and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER
from martloom.folders import materialize
from martloom.functions.arithmetic import money_sum, zero_if_null
from martloom.functions.text import normalize_email
from martloom.functions.times import truncate_to_day, truncate_to_month, seconds_between
from martloom.models.history import deduplicate_versions
from martloom.operators.components import connected_components
from martloom.operators.joins import lookup_join, union_all
from martloom.operators.latest import latest_per_key
from martloom.operators.ordered import (
    group_size,
    with_window_columns,
    row_number_in_group,
    lag_value,
)

_SECONDS_PER_DAY = 86_400


def compute_revenue_by_segment(
    purchases: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Compute monthly revenue by each customer's segment and stage as of the end of the order date.

    This is an as-of join. Both sides are first reduced to one row per customer and day, so the size of each
    window partition is bounded by the number of days.
    """
    daily_snapshots = latest_per_key(
        customer_changes.withColumn("day", truncate_to_day("valid_from")),
        ["customer_id", "day"],
        ["valid_from", *LOAD_ORDER],
    ).select(
        "customer_id", "day", F.struct("segment", "lifecycle_stage").alias("profile")
    )
    daily_purchases = purchases.groupBy(
        "customer_id", F.col("order_date").alias("day")
    ).agg(F.count("*").alias("purchases"), F.sum("total_amount").alias("amount"))
    profile_first_window = Window.partitionBy("customer_id").orderBy(
        "day", F.col("profile").isNull()
    )
    timeline = union_all([daily_snapshots, daily_purchases]).withColumn(
        "profile", F.last("profile", True).over(profile_first_window)
    )
    return (
        timeline.dropna(subset="purchases")
        .groupBy(
            truncate_to_month("day").alias("order_month"),
            "profile.segment",
            "profile.lifecycle_stage",
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            money_sum("amount").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def compute_stage_transitions(customer_changes: DataFrame) -> DataFrame:
    """Count lifecycle stage transitions, with the mean and median days spent in the previous stage.

    The median is exact. It is computed by ranking the durations, which avoids holding them in one aggregation buffer.
    """
    stages = deduplicate_versions(customer_changes).selectExpr(
        "customer_id", "valid_from", "lifecycle_stage AS to_stage"
    )
    versions = with_window_columns(
        stages.dropna(),
        ["customer_id"],
        ["valid_from"],
        from_stage=lag_value("to_stage"),
    )
    stage_starts = versions.filter(~F.col("to_stage").eqNullSafe(F.col("from_stage")))
    transitions = (
        with_window_columns(
            stage_starts,
            ["customer_id"],
            ["valid_from"],
            left_from=lag_value("valid_from"),
        )
        .dropna(subset="from_stage")
        .withColumn("seconds", seconds_between(F.col("left_from"), F.col("valid_from")))
    )
    transition_key = ["from_stage", "to_stage"]
    ranked = with_window_columns(
        transitions,
        transition_key,
        ["seconds", "customer_id", "valid_from"],
        place=row_number_in_group(),
        moves=group_size(),
    )
    days = F.col("seconds").cast("double") / _SECONDS_PER_DAY
    is_median_row = F.expr("place IN ((moves + 1) DIV 2, moves DIV 2 + 1)")
    return ranked.groupBy(*transition_key).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(days).alias("mean_days"),
        F.avg(F.when(is_median_row, days)).alias("median_days"),
    )


def build_identity_clusters(customer_changes: DataFrame) -> DataFrame:
    """Cluster customers connected by shared email addresses, current or historical.

    Each customer is linked only to the smallest customer ID with the same address, so a placeholder address
    shared by millions adds just one edge per customer.
    """
    email = normalize_email(F.trim("email")).alias("address")
    customer_emails = materialize(
        customer_changes.dropna(subset="customer_id")
        .select("customer_id", email)
        .distinct()
    )
    min_id_per_email = customer_emails.groupBy("address").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = lookup_join(customer_emails, min_id_per_email, ["address"], "inner").select(
        "customer_id", "first_holder"
    )

    non_root_members = connected_components(edges).toDF("customer_id", "cluster_id")
    non_root_counts = non_root_members.groupBy("cluster_id").agg(
        F.count("*").alias("followers")
    )
    default_clusters = customer_emails.select(
        "customer_id", F.col("customer_id").alias("cluster_id")
    )
    clustered = (
        non_root_members.union(default_clusters)
        .groupBy("customer_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return lookup_join(clustered, non_root_counts, ["cluster_id"]).select(
        "customer_id",
        "cluster_id",
        (zero_if_null("followers") + 1).alias("cluster_size"),
    )
