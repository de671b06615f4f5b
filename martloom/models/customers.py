"""Customer dimension and the per-customer aggregates used to build it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions import labels
from martloom.functions.arithmetic import money_sum, zero_if_null, safe_divide
from martloom.functions.text import concat_sorted_distinct
from martloom.functions.times import truncate_to_day

# Order and order line fields required by the order summary.
ORDER_FIELDS = (
    "order_id",
    "customer_email",
    "order_date",
    "status",
    "total_amount",
    "payment_method",
    "channel",
)
LINE_FIELDS = ("order_item_id", "order_id", "product_id")

SCORE_COLUMNS = (
    "value_tier",
    "engagement_status",
    "campaign_engagement_level",
    "customer_health_score",
)
DIMENSION_COLUMNS = (
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "full_name",
    "company",
    "industry",
    "crm_segment",
    "lifecycle_stage",
    "lead_source",
    "customer_since",
    "tenure_days",
    "total_orders",
    "lifetime_revenue",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "customer_lifespan_days",
    "total_items_purchased",
    "purchase_channels",
    "campaign_responses",
    "campaigns_engaged",
    "last_campaign_response",
    *SCORE_COLUMNS,
)
_ZERO_FILL_COLUMNS = (
    "total_orders",
    "lifetime_revenue",
    "avg_order_value",
    "campaign_responses",
    "campaigns_engaged",
)


def aggregate_order_lines(items: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate order lines to one row per order to avoid fan-out when joining to orders."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("product_id").alias("unique_products"),
        *extra_aggregates,
    )


def order_summary(
    orders: DataFrame, items: DataFrame | None = None, *, normalize_email: bool = False
) -> DataFrame:
    """Compute lifetime metrics for completed orders per customer email, plus line metrics if ``items`` is given.

    Grouping by email is case-sensitive unless ``normalize_email`` is set.
    ``total_unique_products`` sums per-order counts, so a product is counted once for each order that contains it.
    """
    completed = orders.filter(F.col("status") == "completed")
    if normalize_email:
        completed = completed.withColumn("customer_email", F.lower("customer_email"))
    line_metrics = []
    if items is not None:
        completed = completed.join(aggregate_order_lines(items), "order_id", "left")
        line_metrics = [
            F.sum("item_count").alias("total_items_purchased"),
            F.sum("unique_products").alias("total_unique_products"),
        ]
    first_order = F.min("order_date")
    last_order = F.max("order_date")
    return completed.groupBy("customer_email").agg(
        # Staged orders are unique by order_id, so a distinct count is unnecessary.
        F.count("order_id").alias("total_orders"),
        money_sum("total_amount").alias("lifetime_revenue"),
        safe_divide(F.sum("total_amount"), F.count("total_amount"), None).alias(
            "avg_order_value"
        ),
        first_order.alias("first_order_date"),
        last_order.alias("last_order_date"),
        F.datediff(last_order, first_order).alias("customer_lifespan_days"),
        *line_metrics,
        concat_sorted_distinct("channel").alias("purchase_channels"),
        concat_sorted_distinct("payment_method").alias("payment_methods"),
    )


def campaign_engagement(responses: DataFrame) -> DataFrame:
    """Compute the response count, distinct campaign count and latest response time per customer."""
    return responses.groupBy("customer_id").agg(
        F.count("*").alias("campaign_responses"),
        F.count_distinct("campaign_id").alias("campaigns_engaged"),
        F.max("responded_at").alias("last_campaign_response"),
    )


def score_customers(
    customers: DataFrame, summary: DataFrame, engagement: DataFrame, as_of: date
) -> DataFrame:
    """Join customers to their order and campaign metrics and add the four score columns.

    Orders are joined on email, case-insensitively. If the summary contains multiple case variants of an email,
    the customer gets one row per variant, distinguished by ``order_email``.
    """
    # Join engagement first, while both sides are still partitioned by customer. The email join then shuffles
    # both sides, which lets AQE split partitions skewed by a common or null email.
    joined = customers.join(engagement, "customer_id", "left").join(
        summary.withColumnRenamed("customer_email", "order_email"),
        F.lower("email") == F.lower("order_email"),
        "left",
    )
    orders = F.col("total_orders")
    revenue = F.col("lifetime_revenue")
    responses = F.col("campaign_responses")
    days_since_order = F.datediff(F.lit(as_of), "last_order_date")
    return joined.withColumns(
        {name: zero_if_null(name) for name in _ZERO_FILL_COLUMNS}
    ).withColumns(
        {
            "value_tier": labels.value_tier(revenue),
            "engagement_status": labels.engagement_status(days_since_order),
            "campaign_engagement_level": labels.engagement_level(responses),
            "customer_health_score": labels.health_score(
                orders, revenue, responses, days_since_order
            ),
        }
    )


def customer_360(scored_customers: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension from the output of :func:`score_customers`."""
    profile_columns = {
        "full_name": F.concat("first_name", F.lit(" "), "last_name"),
        "crm_segment": F.col("segment"),
        "customer_since": F.col("created_at"),
        "tenure_days": F.datediff(F.lit(as_of), truncate_to_day("created_at")),
    }
    return scored_customers.withColumns(profile_columns).select(*DIMENSION_COLUMNS)
