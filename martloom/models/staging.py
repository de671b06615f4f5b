"""Staging models that parse raw JSON into typed rows and derive current state from change feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER, get_payload_fields
from martloom.functions.payloads import read_payload
from martloom.functions.times import instant
from martloom.operators.latest import latest_per_key

GOOGLE_PLATFORM = "google_ads"
FACEBOOK_PLATFORM = "facebook_ads"
PLATFORMS = (GOOGLE_PLATFORM, FACEBOOK_PLATFORM)

# Sort keys, based on the load metadata columns, that order a source row's changes. Higher values are newer.
ChangeOrder = Sequence[Column | str]


def filter_loaded_before(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return the rows loaded strictly before ``run_time``."""
    return rows.filter(F.col("loaded_at") < instant(run_time))


def typed_rows(raw: DataFrame, raw_table: str, fields: Sequence[str] = ()) -> DataFrame:
    """Parse a raw table into typed payload fields, a ``deleted`` flag and the load order columns.

    Catalyst cannot prune fields from a strict JSON parse, so pass ``fields`` when only a subset is needed.
    Parsing is skipped if the input is already typed.
    """
    payload_fields = get_payload_fields(raw_table, *fields)
    parsed = (
        read_payload(raw, payload_fields, keep=LOAD_ORDER)
        if "record_value" in raw.columns
        else raw
    )
    return parsed.select(*payload_fields, "deleted", *LOAD_ORDER)


def get_current_state(
    changes: DataFrame,
    key: str,
    drop_deleted: bool = False,
    order_by: ChangeOrder = LOAD_ORDER,
) -> DataFrame:
    """Return the latest change per key (by load order by default). ``drop_deleted`` removes deletes and null keys."""
    state = latest_per_key(changes, [key], order_by)
    if drop_deleted:
        state = state.filter(~F.col("deleted") & F.col(key).isNotNull())
    return state.drop("deleted", "kafka_offset", "kafka_partition")


def with_line_totals(items: DataFrame) -> DataFrame:
    """Add ``line_total``, the amount after discount, to each order line."""
    gross_amount = F.col("quantity") * F.col("unit_price")
    discount_amount = F.coalesce(gross_amount * F.col("discount"), F.lit(0))
    return items.withColumn(
        "line_total", (gross_amount - discount_amount).try_cast("decimal(12,2)")
    )


def campaign_responses(raw: DataFrame) -> DataFrame:
    """Parse campaign responses. Each row is treated as an event, so updates and deletes are not merged."""
    return typed_rows(raw, "raw_crm_campaign_responses")


def traffic_reports(raw: DataFrame, *, pull_details: bool = False) -> DataFrame:
    """Parse web traffic records."""
    return _metric_records(raw, "raw_ga_sessions", pull_details).withColumnRenamed(
        "date", "session_date"
    )


def google_reports(raw: DataFrame, *, pull_details: bool = False) -> DataFrame:
    """Parse Google Ads records and convert cost from micros to currency units."""
    return (
        _metric_records(raw, "raw_google_ads", pull_details, GOOGLE_PLATFORM)
        .withColumnsRenamed({"date": "ad_date", "cost_micros": "cost"})
        .withColumn("cost", F.expr("try_cast(cost * 0.000001 AS decimal(12,2))"))
    )


def facebook_reports(raw: DataFrame, *, pull_details: bool = False) -> DataFrame:
    """Parse Facebook Ads records and rename columns to the names shared by both ad platforms."""
    column_mapping = {
        "date": "ad_date",
        "spend": "cost",
        "actions": "conversions",
        "action_values": "conversion_value",
    }
    return _metric_records(
        raw, "raw_fb_ads", pull_details, FACEBOOK_PLATFORM
    ).withColumnsRenamed(column_mapping)


def _metric_records(
    raw: DataFrame, raw_table: str, pull_details: bool, platform: str | None = None
) -> DataFrame:
    """Parse a metrics feed. ``pull_details`` adds the columns used only to deduplicate overlapping pulls."""
    fields = [
        name
        for name in get_payload_fields(raw_table)
        if pull_details or name != "extracted_at"
    ]
    load_columns = LOAD_ORDER if pull_details else ["loaded_at"]
    platform_columns = [F.lit(platform).alias("platform")] if platform else []
    return typed_rows(raw, raw_table, fields).select(
        *fields, *platform_columns, *load_columns
    )
