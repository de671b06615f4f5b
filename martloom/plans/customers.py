"""Jobs that build the customer dimension, its intermediate models and the purchase fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.folders import resolve_output_folder
from martloom.models import purchases
from martloom.models.customers import SCORE_COLUMNS
from martloom.models.graph import Models
from martloom.run_calendar import Calendar
from martloom.sinks.tables import rebuild


def customer_order_summary(
    spark: SparkSession, data_dir: str, *, normalize_email: bool = False
) -> DataFrame:
    """Aggregate lifetime metrics for completed orders and their line items by customer email.

    Returns one row per email exactly as it appears in the orders, unless ``normalize_email`` is set. Item counts
    are the number of order lines, not the sum of quantities.
    """
    return Models.over(spark, data_dir, normalize_email=normalize_email).order_summary


def campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign response metrics by customer.

    Returns one row per responding customer id, including ids missing from the CRM. Every landed row counts as
    a response.
    """
    return Models.over(spark, data_dir).engagement


def customer_scores(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute the value tier, recency status, engagement level and health score of every customer.

    Returns the same rows as ``dim_customer_360`` with only the scores, which is much cheaper to compute.
    See :mod:`martloom.functions.labels` for the thresholds and point values.
    """
    as_of = as_of or Calendar.current().report_day
    return (
        Models.over(spark, data_dir)
        .customer_scores(as_of)
        .select("customer_id", "order_email", *SCORE_COLUMNS)
    )


def dim_customer_360(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    drop_deleted: bool = False,
    normalize_email: bool = False,
) -> DataFrame:
    """Rebuild the customer dimension: CRM profile, lifetime orders, campaign responses and scores.

    Orders are joined to customers by case-insensitive email, so a customer gets one row per email variant in
    the orders. Tenure and recency are calculated relative to ``as_of``.
    """
    as_of = as_of or Calendar.current().report_day
    models = Models.over(
        spark, data_dir, drop_deleted=drop_deleted, normalize_email=normalize_email
    )
    return rebuild(
        models.customer_360(as_of),
        f"{resolve_output_folder(spark, output_dir)}/dim_customer_360",
    )


def live_customer_360(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return one row per non-deleted customer, matching order emails case-insensitively.

    Use this list for campaign targeting. Customers who share an email are each assigned all of its orders.
    """
    as_of = as_of or Calendar.current().report_day
    models = Models.over(spark, data_dir, drop_deleted=True, normalize_email=True)
    return models.customer_scores(as_of).select(
        "customer_id",
        "email",
        "total_orders",
        "lifetime_revenue",
        "last_order_date",
        "campaign_responses",
        "value_tier",
        "engagement_status",
        "customer_health_score",
    )


def fct_purchases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order-level fact table, with each purchase linked to one CRM customer and numbered per buyer.

    A purchase is a completed order with an id, a date and an amount. Buyers are identified by lowercased email.
    If several customers share that email, the purchase is assigned to the lowest customer id.
    """
    purchases_df = purchases.with_purchase_sequence(
        Models.over(spark, data_dir).customer_purchases
    )
    return rebuild(
        purchases_df, f"{resolve_output_folder(spark, output_dir)}/fct_purchases"
    )
