"""Tests for data quality checks, source freshness and payload audits. The invalid rows are synthetic."""

import json
from datetime import timedelta

from martloom.plans import quality
from martloom.quality.data_tests import (
    AcceptedValues,
    Between,
    NotNull,
    Unique,
    run_data_tests,
)
from tests.support import at, make_raw_rows, rows, write_tables


def test_data_tests_continue_after_failures_and_errors(spark):
    data = [
        (1, "a", 0),
        (1, "b", 101),
        (1, None, 100),
        (None, "a", None),
        (None, "z", -1),
    ]
    model_df = spark.createDataFrame(data, "id int, tier string, score int")
    checks = [
        NotNull("id"),
        Unique("id"),
        Unique("score"),
        AcceptedValues("tier", ["a", "b"]),
        Between("score", 0, 100),
        Between("id", lowest=0),
        NotNull("no_such_column"),
    ]
    results_df = run_data_tests(
        {"full": model_df, "empty": model_df.limit(0)},
        {"full": checks, "empty": checks[:2]},
    )
    assert rows(results_df) == [
        ("empty", "id", "not_null", 0, "pass"),
        ("empty", "id", "unique", 0, "pass"),
        ("full", "id", "between", 0, "pass"),
        ("full", "id", "not_null", 2, "fail"),
        ("full", "id", "unique", 1, "fail"),
        ("full", "no_such_column", "not_null", None, "error"),
        ("full", "score", "between", 2, "fail"),
        ("full", "score", "unique", 0, "pass"),
        ("full", "tier", "accepted_values", 1, "fail"),
    ]


def test_table_is_stale_only_when_freshness_threshold_is_exceeded(spark, tmp_path):
    cases = {
        "raw_crm_customers": ("11:50", "pass"),
        "raw_crm_campaign_responses": ("11:49:59.999999", "warn"),
        "raw_ecom_orders": ("10:00", "warn"),
        "raw_ecom_order_items": ("09:59:59", "error"),
        "raw_ga_sessions": ("13:00", "pass"),
    }
    tables = {
        name: make_raw_rows(name, None, loaded_at=f"2024-05-01 {time}")
        for name, (time, _) in cases.items()
    }
    thresholds = {
        "warn_after": timedelta(minutes=10),
        "error_after": timedelta(hours=2),
    }
    data_dir = write_tables(tmp_path, **tables)
    freshness_df = quality.source_freshness(
        spark, data_dir, as_of=at("2024-05-01 12:00"), **thresholds
    )
    never_loaded = {"raw_google_ads": "error", "raw_fb_ads": "error"}
    expected = {name: status for name, (_, status) in cases.items()} | never_loaded
    assert dict(rows(freshness_df, "raw_table", "status")) == expected


def test_schema_conformance_checks_json_literal_types(spark, tmp_path):
    fields = [
        {"name": "n", "type": "int"},
        {"name": "x", "type": "double"},
        {"name": "s", "type": ["null", "string"]},
    ]
    schema = {"schema_id": 1, "subject": "marketing.fb_ads-value", "schema_version": 2}
    schema["definition"] = json.dumps({"fields": fields})
    payloads = [
        '{"n":1,"x":1,"s":""}',
        '{"n":1.0,"x":1e3,"s":1}',
        '{"n":2147483648,"x":"1","s":null}',
        '{"n":1e0,"X":1}',
        "[]",
    ]
    data_dir = write_tables(
        tmp_path,
        record_schemas=[schema],
        raw_fb_ads=make_raw_rows("raw_fb_ads", *payloads),
    )
    assert rows(quality.feed_schema_conformance(spark, data_dir)) == [
        ("fb_ads", "n", 1, 1, 3),
        ("fb_ads", "s", 4, 0, 1),
        ("fb_ads", "x", 2, 2, 1),
    ]


def test_cast_failures_are_quarantined_and_counted_in_schema_drift_report(
    spark, tmp_path
):
    payloads = [
        {
            "order_date": "2024-02-30",
            "total_amount": "12,50",
            "discount_amount": None,
            "shipping_amount": {"net": [1]},
        },
        {"order_date": 19782, "total_amount": "12.50"},
        {},
        "[1]",
    ]
    data_dir = write_tables(
        tmp_path, raw_ecom_orders=make_raw_rows("raw_ecom_orders", *payloads) * 2
    )
    assert rows(
        quality.staging_cast_quarantine(spark, data_dir), "field_name", "raw_text"
    ) == [
        ("order_date", "2024-02-30"),
        ("shipping_amount", '{"net":[1]}'),
        ("total_amount", "12,50"),
    ]
    assert rows(
        quality.payload_schema_drift(spark, data_dir),
        "field_name",
        "json_kind",
        "row_count",
        "row_share",
    ) == [
        ("discount_amount", "null", 2, 1 / 3),
        ("order_date", "number", 2, 1 / 3),
        ("order_date", "string", 2, 1 / 3),
        ("shipping_amount", "object", 2, 1 / 3),
        ("total_amount", "string", 4, 2 / 3),
    ]
