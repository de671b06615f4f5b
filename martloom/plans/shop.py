"""Jobs that process captured product, CRM campaign and page view data."""

from pyspark.sql import DataFrame, SparkSession

from martloom.analytics import funnel, touches
from martloom.folders import resolve_output_folder
from martloom.models import catalog
from martloom.models.graph import Models
from martloom.sinks.tables import rebuild
from martloom.sources.tables import read_table


def dim_products(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension from each product's latest catalogue record and lifetime sales.

    One row per product with a catalogue record or a purchased order item. Its status is listed, deleted or unknown.
    """
    models = Models.over(spark, data_dir)
    products_df = catalog.products(
        read_table(spark, data_dir, "topic_messages"),
        models.purchases,
        models.order_items,
    )
    return rebuild(
        products_df, f"{resolve_output_folder(spark, output_dir)}/dim_products"
    )


def dim_crm_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_days: int = touches.WINDOW_DAYS,
) -> DataFrame:
    """Rebuild the CRM campaign dimension with status, budget, responders and attributed revenue.

    One row per campaign with a record or a response. Revenue is attributed as in ``purchase_last_touch``, so no
    purchase is double counted.
    """
    models = Models.over(spark, data_dir).parsed_once("raw_crm_campaign_responses", ())
    attributed_df = touches.attribute_last_touch(
        models.customer_purchases, models.responses, window_days
    )
    messages_df = read_table(spark, data_dir, "topic_messages")
    campaigns_df = catalog.crm_campaigns(
        messages_df, touches.filter_touches(models.responses), attributed_df
    )
    return rebuild(
        campaigns_df, f"{resolve_output_folder(spark, output_dir)}/dim_crm_campaigns"
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that progress from product page to cart to checkout, in that order.

    One row per session start date, with the mean time from product page to checkout. Sessions are defined as in
    ``stream_page_view_sessions``.
    """
    return funnel.compute_daily_funnel(read_table(spark, data_dir, "topic_messages"))
