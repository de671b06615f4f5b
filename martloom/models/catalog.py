"""Product and CRM campaign dimensions, combining current source attributes with sales metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.feeds import (
    MESSAGE_ORDER,
    PRIMARY_KEYS,
    SOURCE_FIELDS,
    TOPIC_BY_RAW_TABLE,
)
from martloom.functions.arithmetic import to_money, zero_if_null, safe_divide
from martloom.functions.payloads import read_payload
from martloom.operators.joins import lookup_join
from martloom.operators.latest import latest_per_key


def entries(messages: DataFrame, raw_table: str) -> DataFrame:
    """Return a source table's columns and ``deleted`` flag from the latest message per primary key."""
    key = PRIMARY_KEYS[raw_table]
    fields = SOURCE_FIELDS[raw_table]
    topic_messages = messages.filter(
        F.col("kafka_topic") == TOPIC_BY_RAW_TABLE[raw_table]
    )
    changes = read_payload(
        topic_messages, fields, source="message_value", keep=MESSAGE_ORDER
    ).dropna(subset=key)
    return latest_per_key(changes, [key], MESSAGE_ORDER).select(*fields, "deleted")


def products(
    messages: DataFrame, purchases: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return every product with a catalog record or a sale, along with its lifetime sales net of returns."""
    buyers = purchases.select("order_id", "buyer", "order_date")
    line_items = lookup_join(
        order_items.dropna(subset="product_id"), buyers, ["order_id"], "inner"
    )
    sales = line_items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("purchases"),
        F.count_distinct("buyer").alias("buyers"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.max("order_date").alias("last_sold"),
    )
    status = (
        F.when(F.col("deleted"), "deleted")
        .when(~F.col("deleted"), "listed")
        .otherwise("unknown")
    )
    all_products = entries(messages, "raw_ecom_products").join(
        sales, "product_id", "full"
    )
    return all_products.select(
        "product_id",
        status.alias("catalog_status"),
        *("name", "price", "stock"),
        *(zero_if_null(name).alias(name) for name in ("purchases", "buyers", "units")),
        to_money("revenue").alias("revenue"),
        "last_sold",
    )


def crm_campaigns(
    messages: DataFrame, touches: DataFrame, attributed_purchases: DataFrame
) -> DataFrame:
    """Return every campaign with a CRM record or a response, along with its attributed purchases and ROI on budget."""
    by_responder = touches.distinct().groupBy("campaign_id", "customer_id").count()
    reach = by_responder.groupBy("campaign_id").agg(
        F.sum("count").alias("touches"), F.count("*").alias("responders")
    )
    purchases_by_campaign = attributed_purchases.groupBy("campaign_id")
    sales = purchases_by_campaign.agg(
        F.count("*").alias("purchases"), F.sum("total_amount").alias("revenue")
    )
    all_campaigns = entries(messages, "raw_crm_campaigns").join(
        reach.join(sales, "campaign_id", "left"), "campaign_id", "full"
    )
    return all_campaigns.select(
        *("campaign_id", "name", "status", "budget"),
        F.col("deleted").eqNullSafe(True).alias("deleted"),
        *(
            zero_if_null(name).alias(name)
            for name in ("touches", "responders", "purchases")
        ),
        to_money("revenue").alias("revenue"),
        safe_divide(
            100 * (to_money("revenue") - F.col("budget")), "budget", None
        ).alias("roi_pct"),
    )
