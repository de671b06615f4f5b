"""Tests for the end-to-end jobs and the command-line interface."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from martloom.cli import build_parser, main
from martloom.feeds import MODELLED_CHANGE_TABLES
from martloom.models import staging
from martloom.models.graph import STAGING_VIEWS
from martloom.plans import sql, warehouse
from martloom.sinks.raw_zone import RAW_TABLES, RawZone
from martloom.sinks.topics import Topic
from martloom.warehouse import MATERIALIZATIONS, health_report
from tests.sample_calendar import SAMPLE_CALENDAR
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    message,
    make_raw_rows,
    rows,
    run_reference_sql,
    stored_rows,
    write_tables,
)

REPORT_DAY = SAMPLE_CALENDAR.report_day
BACKLOG_LOAD_TIME = SAMPLE_CALENDAR.landing_time
MARTS = (
    "dim_customer_360",
    "fct_ad_performance_daily",
    "fct_campaign_roi",
    "fct_marketing_attribution",
)


def test_health_report_reflects_rows_dropped_by_view(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        raw_ga_sessions=make_raw_rows(
            "raw_ga_sessions", {"sessions": 1}, {"sessions": 2}
        ),
    )
    monkeypatch.setitem(
        STAGING_VIEWS,
        "stg_ga_sessions",
        lambda models: models.traffic_reports().filter("sessions > 1"),
    )
    assert ("stg_ga_sessions", "view", 1, 0) in rows(
        warehouse.warehouse_build(spark, data_dir)
    )


@pytest.mark.parametrize("job", [warehouse.sources_to_warehouse])
def test_feed_failure_propagates_after_other_feeds_finish(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    original_publish = Topic.publish
    published_counts = {}

    def publish_or_fail(topic, messages):
        if topic.name == "marketing.google_ads":
            raise OSError("The topic cannot be written.")
        return published_counts.setdefault(
            topic.name, original_publish(topic, messages)
        )

    monkeypatch.setattr(Topic, "publish", publish_or_fail)
    with pytest.raises(ExceptionGroup, match="google_ads"):
        job(spark, tiny_dir, output_dir=str(tmp_path))
    assert published_counts["marketing.fb_ads"] > 0
    assert not (tmp_path / "fct_ad_performance_daily").exists()


def test_refresh_lands_backlog_expires_deleted_customers_and_is_idempotent(
    spark, tmp_path
):
    customers = [{"customer_id": name, "email": name} for name in ("stays", "leaves")]
    order = {
        "order_id": 1,
        "customer_email": "stays",
        "status": "completed",
        "order_date": "2025-01-10",
    }
    backlog = [
        message("raw_crm_customers", 1, customers[1]),
        message("raw_crm_customers", 2, customers[1] | {"__deleted": "true"}),
        message("raw_crm_contacts", 0, {}),
        message("raw_crm_contacts", 1, "{"),
        message("raw_ecom_orders", 0, order | {"total_amount": 70}),
        message("raw_fb_ads", 1, {"date": "2024-12-01", "spend": 100}),
        message("raw_fb_ads", 2, {"date": "2024-12-02", "spend": 20}),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_crm_customers=make_raw_rows("raw_crm_customers", *customers),
        raw_fb_ads=make_raw_rows(
            "raw_fb_ads", {"date": "2024-12-01", "spend": 5, "campaign_name": "Winter"}
        ),
        topic_messages=backlog,
    )
    first_report, second_report = (
        rows(warehouse.warehouse_refresh(spark, data_dir, output_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first_report == second_report and len(first_report) == 44
    assert set(first_report) >= {
        (1, "raw_crm_contacts", 0, 0, None, None, None),
        (2, "raw_crm_contacts", 1, 0, None, None, None),
        (2, "raw_crm_customers", 3, 0, None, None, None),
        (1, "dim_customer_360", 2, 0, 0, 0, None),
        (2, "dim_customer_360", 2, 0, 70, 1, None),
        (1, "fct_campaign_roi", 1, 0, 5, None, None),
        (2, "fct_campaign_roi", 2, 1, 25, None, None),
        (1, "snap_crm_customers", 2, 0, None, None, 2),
        (2, "snap_crm_customers", 2, 0, None, None, 1),
    }
    query = "SELECT max(valid_to), (SELECT count(*) FROM raw_crm_contacts) FROM snap_crm_customers"
    result_df = warehouse.warehouse_query(
        spark, data_dir, output_dir=str(tmp_path), sql=query
    )
    assert rows(result_df) == [(BACKLOG_LOAD_TIME, 1)]


def test_refresh_parses_each_staged_file_once_and_counts_malformed_rows(
    spark, tmp_path, monkeypatch
):
    # These malformed payloads are synthetic test data.
    malformed_payloads = [None, "", "{", "[]", {}]
    orders = (
        make_raw_rows(
            "raw_ecom_orders", {"order_id": 1}, {"order_id": 1}, *malformed_payloads
        )
        * 2
    )
    backlog = [
        message("raw_ecom_orders", offset, {"order_id": offset - 10})
        for offset in (11, 12, 12)
    ]
    traffic_rows = make_raw_rows("raw_ga_sessions", *malformed_payloads)
    data_dir = write_tables(
        tmp_path / "in",
        raw_ecom_orders=orders,
        raw_ga_sessions=traffic_rows,
        topic_messages=backlog,
    )
    original_read_payload = staging.read_payload
    parse_counts = Counter()

    def read_payload_spy(raw, *args, **kwargs):
        parse_counts.update(
            file
            for file in raw.inputFiles()
            if "raw_crm_campaign_responses" not in file
        )
        return original_read_payload(raw, *args, **kwargs)

    monkeypatch.setattr(staging, "read_payload", read_payload_spy)
    assert set(rows(warehouse.warehouse_refresh(spark, data_dir))) >= {
        (1, "raw_ecom_orders", 14, 0, None, None, None),
        (2, "raw_ecom_orders", 16, 0, None, None, None),
        (1, "stg_ecom_orders", 2, 0, None, None, None),
        (2, "stg_ecom_orders", 3, 0, None, None, None),
        (2, "stg_ga_sessions", 5, 0, None, None, None),
        (2, "fct_marketing_attribution", 1, 1, None, None, None),
        (2, "dim_customer_360", 0, 0, 0, 0, None),
        (2, "snap_crm_customers", 0, 0, None, None, 0),
    }
    assert spark.table("raw_ecom_orders").filter("record_value = '{'").count() == 2
    assert list(parse_counts.values()) == [1] * (len(STAGING_VIEWS) + 1)


def test_health_report_scans_each_mart_once(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    warehouse.warehouse_build(spark, write_tables(tmp_path))
    report_df = health_report(
        {name: spark.table(name) for name in (*RAW_TABLES, *MATERIALIZATIONS)}
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"/{mart}/write=") for mart in MARTS] == [1] * len(MARTS)


def test_backlog_is_applied_to_customer_dimension_exactly_once(
    spark, sample_dir, tmp_path
):
    landed_rows = [
        row | {"loaded_at": BACKLOG_LOAD_TIME}
        for row in run_reference_sql("newly_landed_rows", sample_dir).to_pylist()
    ]
    tables = {
        name: stored_rows(sample_dir, name)
        + [row for row in landed_rows if row["raw_table"] == name]
        for name in MODELLED_CHANGE_TABLES
    }
    statement = sql.build_statement("dim_customer_360").replace(
        str(REPORT_DAY), str(BACKLOG_LOAD_TIME.date())
    )
    with connect_duckdb(write_tables(tmp_path / "landed", **tables)) as connection:
        expected = connection.sql(statement).to_arrow_table()

    for _ in range(2):
        assert_same_rows(
            warehouse.changes_to_customer_360(
                spark, sample_dir, output_dir=str(tmp_path)
            ),
            expected,
        )
    assert RawZone(spark, f"{tmp_path}/customer_landing/raw").dead_letters().count() > 0


def test_cli_exits_with_error_when_fail_if_condition_matches(spark, tiny_dir):
    base_args = [
        "source_freshness",
        tiny_dir,
        "--fail-if",
        "status = 'error'",
        "--as-of",
    ]
    main([*base_args, "2024-01-01"])
    with pytest.raises(SystemExit, match="status = 'error': 7"):
        main([*base_args, "2030-01-01"])


@pytest.mark.parametrize(
    "command, options",
    [
        (
            "dim_customer_360 in --as-of 2025-01-31 --drop-deleted",
            {"as_of": date(2025, 1, 31), "drop_deleted": True},
        ),
        ("source_freshness in --warn-after 90", {"warn_after": timedelta(seconds=90)}),
        (
            "snap_crm_customers in --run-times 2025-01-01T06:00",
            {"run_times": [at("2025-01-01 06:00")]},
        ),
        ("fct_ad_performance_incremental in --earlier-loads", {"earlier_loads": []}),
        ("raw_landing_stream in --batch-rows 100", {"batch_rows": 100}),
    ],
)
def test_cli_parses_options_into_typed_keyword_arguments(command, options):
    parsed_args = vars(build_parser().parse_args(command.split()))
    assert parsed_args.pop("job").__name__ == command.split()[0]
    assert parsed_args == {"data_dir": "in", "save": None, "fail_if": None} | options
