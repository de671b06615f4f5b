"""Jobs for the typed tables and the six staging models, each model also registered as a temporary view of its name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martloom.concurrency import gather_results
from martloom.feeds import MODELLED_TABLES
from martloom.folders import resolve_output_folder
from martloom.models.graph import Models
from martloom.sources.tables import InputTable, read_tables
from martloom.streaming.typed_tables import extend_typed_table, table_sizes


def stg_crm_customers(
    spark: SparkSession, data_dir: str, *, drop_deleted: bool = False
) -> DataFrame:
    """Return the typed current state of each CRM customer.

    Keeps the last loaded row per id, including its nulls, even if it is a delete. Rows without an id are grouped
    under a single null id. ``drop_deleted`` excludes both deletes and null ids.
    """
    return Models.over(spark, data_dir, drop_deleted=drop_deleted).create_view(
        "stg_crm_customers"
    )


def stg_ecom_orders(
    spark: SparkSession, data_dir: str, *, drop_deleted: bool = False
) -> DataFrame:
    """Return the typed current state of each shop order.

    Keeps the last loaded row per id, regardless of status. Amounts are rounded to cents.
    """
    return Models.over(spark, data_dir, drop_deleted=drop_deleted).create_view(
        "stg_ecom_orders"
    )


def stg_ecom_order_items(
    spark: SparkSession, data_dir: str, *, drop_deleted: bool = False
) -> DataFrame:
    """Return the typed current state of each order item, with its total after discount.

    Keeps the last loaded row per id. A missing discount is treated as zero, and returns have negative totals.
    """
    return Models.over(spark, data_dir, drop_deleted=drop_deleted).create_view(
        "stg_ecom_order_items"
    )


def stg_ga_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested web-traffic records with typed columns.

    One row per raw row, so a day appears once for each extract that covered it.
    """
    return Models.over(spark, data_dir).create_view("stg_ga_sessions")


def stg_google_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested search-ad records with typed columns and cost in currency units.

    One row per raw row. Each record's cost is rounded to cents here, before any aggregation.
    """
    return Models.over(spark, data_dir).create_view("stg_google_ads")


def stg_fb_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested social-ad records with typed columns and the shared metric names.

    One row per raw row. Spend maps to cost, and conversion actions map to conversions and conversion value.
    """
    return Models.over(spark, data_dir).create_view("stg_fb_ads")


def stream_typed_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally parse new raw rows into typed tables and return one summary row per table.

    With ``<output_dir>/typed`` as their input folder, the models and analyses return the same results without
    parsing any JSON. Ingestion, compaction and the payload audits still need the raw tables.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/typed"
    raw_tables = [InputTable(spark, data_dir, name) for name in MODELLED_TABLES]
    gather_results(
        spark,
        {
            table.name: partial(extend_typed_table, table, folder)
            for table in raw_tables
        },
    )
    return table_sizes(read_tables(spark, folder, MODELLED_TABLES))
