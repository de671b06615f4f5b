"""Data tests, freshness checks and audits."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import METRIC_TOPICS, MODELLED_CHANGE_TABLES, MODELLED_TABLES
from martloom.folders import materialize, materialize_as_table, resolve_output_folder
from martloom.models import ads
from martloom.models.graph import Models
from martloom.models.incremental import AppendOnlyAdFact
from martloom.operators.joins import union_with_label
from martloom.quality import payload_audits, reconciliation
from martloom.quality.data_tests import run_data_tests
from martloom.quality.freshness import ERROR_AFTER, WARN_AFTER, table_freshness
from martloom.run_calendar import Calendar
from martloom.sinks.tables import empty_dataframe, rebuild
from martloom.sources.api_feeds import API_FEEDS
from martloom.sources.record_schemas import ACTIVE_SCHEMA_VERSION, read_catalog
from martloom.sources.tables import read_table, read_tables


def data_test_suite(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Run the declared data tests on the four marts, recomputed from the raw tables.

    One row per test in :data:`martloom.quality.data_tests.MART_TESTS`, with its failures and status.
    """
    as_of = as_of or Calendar.current().report_day
    models = Models.over(spark, data_dir)
    daily_ads_df = materialize(models.daily_ads)
    marts = {
        # The scores have the same rows as the dimension and all its tested columns, but need far less parsing.
        "dim_customer_360": models.customer_scores(as_of),
        "fct_ad_performance_daily": daily_ads_df,
        "fct_marketing_attribution": models.attribution,
        "fct_campaign_roi": ads.campaign_roi(daily_ads_df),
    }
    return run_data_tests(marts)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Check the time since each raw table's last load against the warning and error thresholds.

    One row per table, with the status pass, warn or error. An empty table is reported as an error.
    """
    as_of = as_of or Calendar.current().report_time
    return table_freshness(
        read_tables(spark, data_dir, MODELLED_TABLES), as_of, warn_after, error_after
    )


def feed_schema_conformance(
    spark: SparkSession, data_dir: str, *, schema_version: int = ACTIVE_SCHEMA_VERSION
) -> DataFrame:
    """Validate the ingested metric records against their registered schemas, field by field.

    One row per feed and field, counting the records where it is valid, missing or of the wrong type.
    Unlike staging, this check treats a quoted number as a type mismatch.
    """
    catalog = read_catalog(spark, data_dir)
    results = {}
    for feed in API_FEEDS:
        if schema := catalog.for_topic(feed.topic, schema_version):
            raw_df = read_table(spark, data_dir, METRIC_TOPICS[feed.topic])
            results[feed.name] = payload_audits.schema_conformance(raw_df, schema)
    return (
        union_with_label(results, "feed")
        if results
        else empty_dataframe(
            spark, f"feed string, {payload_audits.CONFORMANCE_COLUMNS}"
        )
    )


def staging_cast_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the CDC table values that staging would silently cast to null.

    One row per raw row and field, with the original value and the position of its message.
    """
    raw_tables = {
        name: read_table(spark, data_dir, name) for name in MODELLED_CHANGE_TABLES
    }
    return rebuild(
        payload_audits.find_cast_failures(raw_tables),
        f"{resolve_output_folder(spark, output_dir)}/cast_quarantine",
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table's payload fields and JSON types, including when each was first and last seen.

    One row per table, top-level field and type. Gives early warning when a source adds, drops or retypes a column.
    """
    return payload_audits.profile_payload_fields(
        {name: read_table(spark, data_dir, name) for name in MODELLED_TABLES}
    )


def ad_fact_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations in the daily ad fact table caused by renamed campaigns or ad sets.

    One row per day and ad set that has multiple fact rows, with the campaign names on those rows.
    """
    return reconciliation.find_duplicate_ad_keys(Models.over(spark, data_dir).daily_ads)


def ad_incremental_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earlier_loads: Sequence[datetime] | None = None,
) -> DataFrame:
    """Update the incremental ad fact table and compare it with a full build to find days to backfill.

    One row per day and platform where the row count or cost differs because records arrived after the day was
    written.
    """
    earlier_loads = (
        Calendar.current().earlier_ad_loads if earlier_loads is None else earlier_loads
    )
    models = Models.over(spark, data_dir)
    reports_df = materialize_as_table(models.ad_reports())
    fact_table = AppendOnlyAdFact(
        spark, f"{resolve_output_folder(spark, output_dir)}/fct_ad_performance_daily"
    )
    fact_table.catch_up(reports_df, models.raw_ads, earlier_loads)
    return reconciliation.ad_fact_drift(
        ads.daily_performance(reports_df), fact_table.read()
    )


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned foreign keys that the customer dimension's joins silently drop.

    One row per missing parent, with the number of rows that reference it: order items without an order, and
    orders or responses without a customer.
    """
    models = Models.over(spark, data_dir)
    # Materialize both because each is used in two relationship checks.
    customers_df = materialize(models.customers(["customer_id", "email"]))
    orders_df = materialize(models.orders(["order_id", "customer_email"]))
    return reconciliation.find_orphan_references(
        customers_df, orders_df, models.order_contents, models.responses
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order items by order and reconcile them with the order totals.

    One row per order, regardless of status. The result is match, mismatch, incomplete (an amount is missing) or
    no_items.
    """
    models = Models.over(spark, data_dir)
    orders_df = models.orders(
        ["order_id", "total_amount", "discount_amount", "shipping_amount"]
    )
    return reconciliation.reconcile_order_totals(orders_df, models.order_items)
