"""Reconciliation and referential integrity checks across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.arithmetic import MONEY_TYPE, to_money, money_sum, zero_if_null
from martloom.functions.labels import first_matching_label
from martloom.functions.text import concat_sorted_distinct
from martloom.models.ads import AD_KEY
from martloom.models.customers import aggregate_order_lines
from martloom.operators.joins import union_with_label


def find_orphan_keys(
    children: DataFrame, child_key: Column, parents: DataFrame, parent_key: Column
) -> DataFrame:
    """Return the non-null foreign keys with no matching parent, and the number of child rows for each.

    Uses a union and one aggregation instead of a join, so partial aggregation reduces hot keys before the shuffle.
    """
    child_keys = children.select(
        child_key.alias("orphan_key"), F.lit(False).alias("is_parent")
    )
    parent_keys = parents.select(
        parent_key.alias("orphan_key"), F.lit(True).alias("is_parent")
    )
    return (
        child_keys.union(parent_keys)
        .groupBy("orphan_key")
        .agg(F.count("*").alias("child_rows"), F.some("is_parent").alias("has_parent"))
        .filter("orphan_key IS NOT NULL AND NOT has_parent")
        .drop("has_parent")
    )


def find_orphan_references(
    customers: DataFrame, orders: DataFrame, items: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the unmatched foreign keys in the three joins that build the customer dimension."""
    order_id = F.col("order_id")
    customer_id = F.col("customer_id")
    orphans_by_relation = {
        "item_order": find_orphan_keys(items, order_id, orders, order_id),
        "order_customer": find_orphan_keys(
            orders, F.lower("customer_email"), customers, F.lower("email")
        ),
        "response_customer": find_orphan_keys(
            responses, customer_id, customers, customer_id
        ),
    }
    return union_with_label(orphans_by_relation, "relation")


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Check whether each order's total equals the sum of its line items, minus discount, plus shipping."""
    item_totals = aggregate_order_lines(
        items,
        F.count("line_total").alias("priced_items"),
        money_sum("line_total").alias("items_total"),
    )
    expected_total = (
        F.col("items_total")
        - zero_if_null("discount_amount")
        + zero_if_null("shipping_amount")
    )
    difference = (F.col("total_amount") - expected_total).cast(MONEY_TYPE)
    status = first_matching_label(
        [
            ("no_items", F.col("item_count").isNull()),
            ("incomplete", F.expr("total_amount IS NULL OR priced_items < item_count")),
            ("match", difference == 0),
        ],
        "mismatch",
    )
    return (
        orders.dropna(subset="order_id")
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            zero_if_null("item_count").alias("item_count"),
            zero_if_null("unique_products").alias("unique_products"),
            "items_total",
            difference.alias("difference"),
            status.alias("verdict"),
        )
    )


def find_duplicate_ad_keys(daily_ads: DataFrame) -> DataFrame:
    """Return the duplicate keys in the daily ad fact, which occur when a campaign or ad set is renamed."""
    by_ad_key = daily_ads.dropna(subset=AD_KEY).groupBy(*AD_KEY)
    return by_ad_key.agg(
        F.count("*").alias("fact_rows"),
        concat_sorted_distinct("campaign_name").alias("campaign_names"),
        money_sum("cost").alias("cost"),
    ).filter(F.col("fact_rows") > 1)


def ad_fact_drift(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Return the dates and platforms where the incremental ad fact differs from a full build in row count or cost."""
    builds = {"full": full, "incremental": incremental}
    build_filters = {name: F.col("side") == name for name in builds}
    by_date_and_platform = (
        union_with_label(builds, "side")
        .dropna(subset="ad_date")
        .groupBy("ad_date", "platform")
    )
    return (
        by_date_and_platform.agg(
            *(
                F.count_if(condition).alias(f"{name}_rows")
                for name, condition in build_filters.items()
            ),
            *(
                to_money(F.sum(F.when(condition, F.col("cost")))).alias(f"{name}_cost")
                for name, condition in build_filters.items()
            ),
        )
        .withColumn(
            "cost_gap", to_money(F.col("full_cost") - F.col("incremental_cost"))
        )
        .filter("full_rows <> incremental_rows OR cost_gap <> 0")
    )
