"""Tests for the landing sink and raw table maintenance. The malformed messages are synthetic."""

import os
from datetime import timedelta

import pytest

from martloom.functions.times import utc_now
from martloom.plans import landing, streams
from martloom.plans.staging import stg_ecom_orders, stg_fb_ads
from martloom.quality import offsets
from martloom.quality.offsets import find_offset_gaps
from martloom.sinks.raw_zone import RAW_TABLES, RawZone, route
from martloom.sources.tables import InputTable, stream_table
from martloom.streaming.landing import Landing
from tests.support import (
    append_input_file,
    assert_same_rows,
    at,
    get_parquet_mtimes,
    get_final_plan,
    make_input_df,
    message,
    make_raw_rows,
    rows,
    run_reference_sql,
    write_tables,
)

ORDERS_TABLE = "raw_ecom_orders"
MESSAGES = [
    message(ORDERS_TABLE, 2**40, {"order_id": 1}, key="k"),
    message(ORDERS_TABLE, 3, "[]"),
    message(ORDERS_TABLE, 4, None),
    message(ORDERS_TABLE, 5, '{"order_id":'),
    message(ORDERS_TABLE, 6, ""),
    message("raw_crm_contacts", 3, "null"),
    message("CRM.public.customers", 7, {}),
]


def test_sample_backlog_lands_exactly_once_with_write_timestamp(spark, sample_dir):
    started_at = utc_now()
    landed_df = landing.raw_landing_stream(spark, sample_dir)
    assert_same_rows(
        landed_df.drop("loaded_at"), run_reference_sql("landable_messages", sample_dir)
    )
    assert all(
        started_at <= loaded_at <= utc_now()
        for (loaded_at,) in rows(landed_df.select("loaded_at").distinct())
    )


def test_every_message_lands_or_has_rejection_reason(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", topic_messages=MESSAGES * 2)
    landed_df = landing.raw_landing_stream(
        spark, data_dir, output_dir=str(tmp_path), batch_rows=5
    )
    assert rows(
        landed_df, "raw_table", "kafka_offset", "record_key", "record_value"
    ) == [
        ("raw_crm_contacts", 3, "", "null"),
        (ORDERS_TABLE, 3, "", "[]"),
        (ORDERS_TABLE, 2**40, "k", '{"order_id": 1}'),
    ]
    assert rows(
        landing.landing_dead_letters(spark, data_dir), "kafka_offset", "reason"
    ) == [
        (4, "tombstone"),
        (5, "invalid_json"),
        (6, "invalid_json"),
        (7, "unlisted_topic"),
    ]
    raw_dir = tmp_path / "landing" / "raw"
    assert rows(RawZone(spark, str(raw_dir)).dead_letters(), "record_value") == [
        ("",),
        ('{"order_id":',),
    ]
    assert all((raw_dir / f"raw_table={name}").is_dir() for name in RAW_TABLES)
    assert rows(stg_ecom_orders(spark, str(raw_dir)), "order_id") == [(None,), ("1",)]


def test_batches_respect_row_limit_and_resume_after_restart(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        topic_messages=[message(ORDERS_TABLE, offset, {}) for offset in range(7)],
    )
    landed_counts = []
    for _ in range(4):
        sink = Landing(spark, str(tmp_path))
        sink.catch_up(InputTable(spark, data_dir, "topic_messages"), 3, max_batches=1)
        landed_counts.append(sink.landed.total())
    assert landed_counts == [3, 3, 1, 0]
    assert rows(sink.read(), "kafka_offset") == [(offset,) for offset in range(7)]


def test_batch_limit_can_change_between_runs_without_copying_input(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        topic_messages=[message(ORDERS_TABLE, offset, {}) for offset in range(150)],
    )
    append_input_file(
        tmp_path / "in",
        "topic_messages",
        [message(ORDERS_TABLE, offset, {}) for offset in range(150, 250)],
    )
    sink = Landing(spark, str(tmp_path / "out"))
    batches = []
    monkeypatch.setattr(
        sink, "merge", lambda batch, label: batches.append(rows(batch, "kafka_offset"))
    )
    for batch_rows, max_batches in [(100, 1), (70, 1), (None, None)]:
        sink.catch_up(
            InputTable(spark, data_dir, "topic_messages"), batch_rows, max_batches
        )
    assert batches == [
        [(offset,) for offset in range(*bounds)]
        for bounds in [(0, 100), (100, 170), (170, 250)]
    ]
    assert get_parquet_mtimes(tmp_path / "out") == {}


@pytest.mark.parametrize(
    "job, first_limit, second_limit",
    [
        (landing.raw_landing_stream, 2, 2),
        (streams.stream_latest_state, 2, 2),
        (landing.raw_landing_stream, None, 3),
        (landing.raw_landing_resume, None, None),
    ],
)
def test_stream_resumes_across_file_sizes_and_batch_limits(
    spark, tmp_path, job, first_limit, second_limit
):
    messages = [
        message(ORDERS_TABLE, offset, {}, key=str(offset)) for offset in range(7)
    ]
    data_dir = write_tables(tmp_path / "in", topic_messages=messages[:2])
    job(spark, data_dir, output_dir=str(tmp_path), batch_rows=first_limit)
    append_input_file(tmp_path / "in", "topic_messages", messages[2:])
    result_df = job(spark, data_dir, output_dir=str(tmp_path), batch_rows=second_limit)
    if job is landing.raw_landing_resume:
        assert (ORDERS_TABLE, 2, 2, 5, 7) in rows(result_df)
    else:
        assert rows(result_df, "kafka_offset") == [(offset,) for offset in range(7)]


def test_caught_up_sink_has_no_backlog(spark, tmp_path):
    messages = [
        message(ORDERS_TABLE, 1, {}),
        message(ORDERS_TABLE, 2, None),
        message(ORDERS_TABLE, 3, "{"),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=messages,
        raw_ecom_orders=make_raw_rows(ORDERS_TABLE, {}, first_offset=1),
    )
    assert rows(landing.landing_backlog(spark, data_dir)) == [
        (ORDERS_TABLE, 0, 1, 0, None)
    ]


def test_running_sink_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", topic_messages=[message(ORDERS_TABLE, 1, {})]
    )
    sink = Landing(spark, str(tmp_path))
    query = sink.start(
        stream_table(spark, data_dir, "topic_messages"),
        every=timedelta(milliseconds=100),
    )
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path / "in",
            "topic_messages",
            [message(ORDERS_TABLE, 1, {}), message(ORDERS_TABLE, 0, {})],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(sink.read(), "kafka_offset") == [(0,), (1,)]


def test_file_with_old_mtime_is_ingested(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", topic_messages=[message(ORDERS_TABLE, 1, {})]
    )
    landing.raw_landing_stream(spark, data_dir, output_dir=str(tmp_path))
    append_input_file(tmp_path / "in", "topic_messages", [message(ORDERS_TABLE, 0, {})])
    os.utime(
        max(get_parquet_mtimes(tmp_path / "in" / "topic_messages.parquet")),
        (10**9, 10**9),
    )
    assert rows(
        landing.raw_landing_stream(spark, data_dir, output_dir=str(tmp_path)),
        "kafka_offset",
    ) == [(0,), (1,)]


def test_partially_written_batch_is_completed_without_duplicates(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path), offsets_per_block=2)
    batch = [message(ORDERS_TABLE, offset, {}) for offset in range(6)]
    zone.land(make_input_df(spark, "topic_messages", batch[1:4]))
    assert zone.land(make_input_df(spark, "topic_messages", batch)) == {ORDERS_TABLE: 3}
    assert rows(zone.table(ORDERS_TABLE), "kafka_offset") == [
        (offset,) for offset in range(6)
    ]


def test_resume_fills_gaps_skips_existing_offsets_and_preserves_input_files(
    spark, tmp_path
):
    existing_rows = (
        make_raw_rows(ORDERS_TABLE, {}, first_offset=1)
        + make_raw_rows(ORDERS_TABLE, {}, first_offset=3) * 2
    )
    backlog = [
        message(ORDERS_TABLE, offset, {}, f"2025-01-0{offset}")
        for offset in (2, 3, 3, 4, 5, 5)
    ]
    data_dir = write_tables(
        tmp_path / "in", raw_ecom_orders=existing_rows, topic_messages=backlog
    )
    original_mtimes = get_parquet_mtimes(tmp_path / "in")
    assert rows(landing.landing_backlog(spark, data_dir)) == [
        (ORDERS_TABLE, 0, 3, 2, at("2025-01-04"))
    ]

    reconciliation = rows(
        landing.raw_landing_resume(spark, data_dir, output_dir=str(tmp_path))
    )
    assert reconciliation == sorted(
        (name, 3, 1, 3, 6) if name == ORDERS_TABLE else (name, 0, 0, 0, 0)
        for name in RAW_TABLES
    )
    assert (ORDERS_TABLE, 6, 4, 0, 6) in rows(
        landing.raw_landing_resume(spark, data_dir, output_dir=str(tmp_path))
    )
    assert get_parquet_mtimes(tmp_path / "in") == original_mtimes


def test_reconciliation_checks_only_overlapping_offset_ranges(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    backlog = [message(ORDERS_TABLE, offset, {}) for offset in range(2, 9)] + [
        message("raw_crm_contacts", 0, {})
    ]
    backlog.append(message(ORDERS_TABLE, 1, {}) | {"kafka_partition": 1})
    data_dir = write_tables(
        tmp_path,
        raw_ecom_orders=make_raw_rows(ORDERS_TABLE, {}, {}, {}, {}),
        topic_messages=backlog,
    )
    checked_offsets = []

    def route_spy(messages):
        checked_offsets.extend(rows(messages, "kafka_offset"))
        return route(messages)

    monkeypatch.setattr(offsets, "route", route_spy)
    reconciliation_df = landing.raw_landing_resume(spark, data_dir)
    assert (ORDERS_TABLE, 4, 2, 6, 10) in rows(reconciliation_df)
    assert checked_offsets == [(2,), (3,)]
    (scan,) = (
        line
        for line in get_final_plan(reconciliation_df).splitlines()
        if f"{ORDERS_TABLE}.parquet" in line
    )
    assert "GreaterThanOrEqual(kafka_offset,2)" in scan


def test_reconciliation_handles_duplicates_malformed_payloads_and_null_partition_or_offset(
    spark, tmp_path
):
    null_partition = {"kafka_partition": None}
    null_offset = {"kafka_offset": None}
    existing_rows = make_raw_rows(ORDERS_TABLE, None, {}, {}, {}, first_offset=3)
    existing_rows += [existing_rows[0] | null_partition, existing_rows[0] | null_offset]
    backlog = [
        *MESSAGES,
        message(ORDERS_TABLE, 3, {}) | null_partition,
        message(ORDERS_TABLE, 3, {}) | null_offset,
    ]
    data_dir = write_tables(
        tmp_path, raw_ecom_orders=existing_rows * 2, topic_messages=backlog * 2
    )
    reconciliation = rows(landing.raw_landing_resume(spark, data_dir))
    # A message with a null offset cannot be matched to existing rows, so it lands in both halves of the run.
    assert [row for row in reconciliation if any(row[1:])] == [
        ("raw_crm_contacts", 0, 0, 1, 1),
        (ORDERS_TABLE, 12, 2, 3, 15),
    ]


def test_compaction_keeps_earliest_row_per_offset(spark, tmp_path):
    duplicate_rows = (
        make_raw_rows(ORDERS_TABLE, None, None, loaded_at="2024-02-01")
        + make_raw_rows(ORDERS_TABLE, None) * 2
    )
    data_dir = write_tables(
        tmp_path / "in",
        raw_ecom_orders=duplicate_rows,
        raw_fb_ads=make_raw_rows("raw_fb_ads", {}) * 2,
    )
    compacted_df = landing.raw_table_compaction(
        spark, data_dir, output_dir=str(tmp_path)
    ).filter(f"raw_table = '{ORDERS_TABLE}'")
    assert rows(compacted_df, "kafka_offset", "loaded_at", "copies") == [
        (0, at("2024-01-01"), 3),
        (1, at("2024-02-01"), 1),
    ]
    assert stg_fb_ads(spark, f"{tmp_path}/compacted").count() == 1


@pytest.mark.parametrize("offsets_per_scan", [1, 4, 1000])
def test_offset_gaps_are_found_inside_and_across_blocks(spark, offsets_per_scan):
    raw_data = [
        (ORDERS_TABLE, 0, offset, offset)
        for offset in (2, 3, 3, 4, 6, 7, *range(21, 192), 193, 2**33)
    ]
    raw_data.append((ORDERS_TABLE, 1, 5, 5))
    raw_df = spark.createDataFrame(
        raw_data,
        "raw_table string, kafka_partition int, kafka_offset bigint, loaded_at bigint",
    )
    assert rows(
        find_offset_gaps(raw_df, offsets_per_scan),
        "first_missing",
        "last_missing",
        "missing_count",
        "resumed_at",
    ) == [
        (5, 5, 1, 6),
        (8, 20, 13, 21),
        (192, 192, 1, 193),
        (194, 2**33 - 1, 2**33 - 194, 2**33),
    ]
