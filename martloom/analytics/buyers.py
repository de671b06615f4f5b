"""Buyer analytics: cohort retention, RFM scores, tier migration and market basket analysis."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER
from martloom.folders import materialize
from martloom.functions.arithmetic import to_money, money_sum, safe_divide
from martloom.functions.labels import value_tier
from martloom.functions.text import normalize_email
from martloom.functions.times import instant, truncate_to_month
from martloom.operators.cooccurrence import basket_sizes, frequent_pairs
from martloom.operators.joins import lookup_join
from martloom.operators.latest import latest_per_key
from martloom.operators.ordered import group_sum, with_window_columns, running_sum

SCORE_LEVELS = 5


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by month of first purchase."""
    monthly = (
        purchases.dropna(subset="buyer")
        .groupBy("buyer", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        # Pre-aggregating to one row per buyer and month limits skew in this window.
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer")))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = monthly.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_buyers"), money_sum("amount").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_buyers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        safe_divide("active_buyers", cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_buyer"
        ),
    )


def build_buyer_profiles(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute the recency, frequency and revenue of each buyer."""
    by_buyer = purchases.dropna(subset="buyer").groupBy("buyer")
    return by_buyer.agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("purchases"),
        money_sum("total_amount").alias("revenue"),
    )


def with_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact fraction of buyers who rank lower.

    Ranking the distinct values yields the lower threshold of each score. These thresholds (at most fifteen)
    are collected and applied to the buyers without a shuffle.
    """
    profiles = materialize(profiles)
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchases"),
        "m_score": F.col("revenue"),
    }
    unpivoted = profiles.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    histogram = unpivoted.groupBy("measure", "merit").count()
    ranked = with_window_columns(
        histogram,
        ["measure"],
        ["merit"],
        through=running_sum("count"),
        buyers=group_sum("count"),
    )
    score = F.expr(f"1 + {SCORE_LEVELS} * (through - count) DIV buyers")
    thresholds = ranked.groupBy("measure", score).agg(F.min("merit")).collect()

    scores = dict.fromkeys(measures, F.lit(1))
    for measure, level, threshold in sorted(thresholds):
        scores[measure] = F.when(
            measures[measure] >= F.lit(threshold), level
        ).otherwise(scores[measure])
    return profiles.withColumns(scores)


def compute_tier_migration(order_changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Count buyers by their previous value tier (from changes loaded before ``cutoff``) and their current tier."""
    snapshots = F.when(
        F.col("loaded_at") < instant(cutoff), F.lit(["then", "now"])
    ).otherwise(F.lit(["now"]))
    snapshot_changes = order_changes.dropna(subset="order_id").withColumn(
        "view", F.explode(snapshots)
    )
    orders = latest_per_key(snapshot_changes, ["order_id", "view"], LOAD_ORDER)

    def sum_revenue(snapshot: str):
        is_eligible = (F.col("view") == snapshot) & (F.col("status") == "completed")
        return to_money(F.sum(F.when(is_eligible, F.col("total_amount")))).alias(
            snapshot
        )

    buyers = orders.groupBy(normalize_email("customer_email").alias("buyer")).agg(
        sum_revenue("then"), sum_revenue("now")
    )
    return (
        buyers.dropna(subset="buyer")
        .groupBy(
            value_tier(F.col("then")).alias("tier_then"),
            value_tier(F.col("now")).alias("tier_now"),
        )
        .agg(
            F.count("*").alias("buyers"),
            money_sum(F.col("now") - F.col("then")).alias("revenue_change"),
        )
    )


def find_frequent_product_pairs(
    purchases: DataFrame, items: DataFrame, min_support: int
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_support`` purchases, with their lift."""
    order_lines = items.select("order_id", "product_id").dropna()
    basket_items = materialize(
        lookup_join(order_lines, purchases, ["order_id"], "left_semi")
        .distinct()
        .toDF("basket", "item")
    )
    sizes = materialize(basket_sizes(basket_items))
    basket_count = sizes.count()
    lift = (
        F.col("baskets_both")
        * float(basket_count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    pairs = frequent_pairs(basket_items, min_support, sizes=sizes).withColumn(
        "lift", lift
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
