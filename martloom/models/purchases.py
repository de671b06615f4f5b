"""Purchases (completed orders with a non-null ID, date and amount) and their buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.text import normalize_email
from martloom.operators.joins import lookup_join
from martloom.operators.ordered import (
    with_window_columns,
    row_number_in_group,
    lag_value,
)

ORDER_FIELDS = (
    "order_id",
    "customer_email",
    "order_date",
    "status",
    "total_amount",
    "channel",
)
CUSTOMER_FIELDS = ("customer_id", "email")


def purchases(orders: DataFrame) -> DataFrame:
    """Filter staged orders to purchases. ``buyer`` is the lowercased email, or null if it is missing."""
    return (
        orders.filter(F.col("status") == "completed")
        .dropna(subset=["order_id", "order_date", "total_amount"])
        .select(
            "order_id",
            "order_date",
            "total_amount",
            "channel",
            normalize_email("customer_email").alias("buyer"),
        )
    )


def with_customer_id(purchase_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up ``customer_id`` by email. If customers share an email, use the smallest ID to avoid join fan-out."""
    customer_lookup = customers.groupBy(normalize_email("email").alias("buyer")).agg(
        F.min("customer_id").alias("customer_id")
    )
    return lookup_join(purchase_rows, customer_lookup, ["buyer"]).select(
        *purchase_rows.columns, "customer_id"
    )


def with_purchase_sequence(purchase_rows: DataFrame) -> DataFrame:
    """Add a per-buyer sequence number and the number of days since the buyer's previous purchase."""
    sequenced = with_window_columns(
        purchase_rows,
        ["buyer"],
        ["order_date", "order_id"],
        number=row_number_in_group(),
        before=lag_value("order_date"),
    )
    has_buyer = F.col("buyer").isNotNull()
    return sequenced.select(
        *purchase_rows.columns,
        F.when(has_buyer, F.col("number")).alias("purchase_no"),
        F.when(has_buyer, F.datediff("order_date", "before")).alias(
            "days_since_previous"
        ),
    )
