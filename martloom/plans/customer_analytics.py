"""Analytics jobs for buyers and customer history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.analytics import buyers, lifecycle
from martloom.models.graph import Models
from martloom.models.history import CHANGE_FIELDS
from martloom.run_calendar import Calendar


def revenue_by_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's segment and lifecycle stage at order time.

    A point-in-time join matches each purchase to the customer version valid at the end of the order date, so
    later changes do not affect past results. Purchases with no matching version are grouped under nulls.
    """
    models = Models.over(spark, data_dir).parsed_once(
        "raw_crm_customers", CHANGE_FIELDS
    )
    return lifecycle.compute_revenue_by_segment(
        models.customer_purchases, models.customer_changes
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue for monthly first-purchase cohorts.

    Returns one row per cohort and month since first purchase, with the share of the cohort that purchased in
    that month and the cumulative revenue per buyer.
    """
    return buyers.compute_cohort_retention(Models.over(spark, data_dir).purchases)


def rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM), relative to all buyers.

    Each score is a quintile based on the exact share of buyers who rank lower, so tied values get the
    same score.
    """
    as_of = as_of or Calendar.current().report_day
    return buyers.with_rfm_scores(
        buyers.build_buyer_profiles(Models.over(spark, data_dir).purchases, as_of)
    )


def value_tier_migration(
    spark: SparkSession, data_dir: str, *, since: datetime | None = None
) -> DataFrame:
    """Compute buyer migration between value tiers by replaying the order feed as of ``since``.

    Returns one row per pair of tiers, with the buyer count and revenue change. Refunds after ``since`` can move a
    buyer to a lower tier. ``since`` defaults to half a year ago.
    """
    since = since or Calendar.current().comparison_time
    fields = ["order_id", "customer_email", "status", "total_amount"]
    return buyers.compute_tier_migration(
        Models.over(spark, data_dir).typed_rows("raw_ecom_orders", fields), since
    )


def lifecycle_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly customers move between lifecycle stages in the CRM funnel.

    Returns one row per pair of stages, including backward transitions, with the mean and exact median days
    spent in the origin stage.
    """
    return lifecycle.compute_stage_transitions(
        Models.over(spark, data_dir).customer_changes
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, least_baskets: int = 3
) -> DataFrame:
    """Find product pairs frequently bought together, with their lift, for cross-sell campaigns.

    Returns one row per pair that appears in at least ``least_baskets`` purchases. A lift above 1 means the
    products co-occur more often than expected by chance.
    """
    models = Models.over(spark, data_dir)
    return buyers.find_frequent_product_pairs(
        models.purchases, models.order_contents, least_baskets
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate CRM records into identities by linking records that have ever shared an email address.

    Returns one row per customer id, with its cluster's minimum id and size. Emails match case-insensitively, and
    clusters are connected components with no limit on path length.
    """
    changes_df = Models.over(spark, data_dir).typed_rows(
        "raw_crm_customers", ["customer_id", "email"]
    )
    return lifecycle.build_identity_clusters(changes_df)
