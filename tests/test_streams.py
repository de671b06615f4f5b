"""Tests that streaming results are unaffected by batch boundaries, arrival order, redeliveries, restarts and crashes."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from martloom.plans import streams
from martloom.sinks.message_log import MessageLog
from martloom.sinks.tables import KeyedTable, Table
from martloom.sources.tables import InputTable
from martloom.streaming import order_matching, watermarked
from tests.support import (
    append_input_file,
    assert_same_rows,
    at,
    message,
    make_raw_rows,
    rows,
    run_reference_sql,
    stored_rows,
)

INPUT_TABLE_BY_JOB = {
    "stream_latest_state": "topic_messages",
    "stream_dedupe_deliveries": "topic_messages",
    "stream_changes_per_hour": "topic_messages",
    "stream_customer_history": "raw_crm_customers",
    "stream_daily_revenue": "raw_ecom_orders",
    "stream_order_item_match": "topic_messages",
    "stream_campaign_spend": "topic_messages",
    "stream_feed_silences": "topic_messages",
    "stream_page_view_sessions": "topic_messages",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a streaming job's input and restarts the job."""

    def append_and_run(job_name: str, new_rows: list[dict], **options):
        append_input_file(tmp_path, INPUT_TABLE_BY_JOB[job_name], new_rows)
        return getattr(streams, job_name)(
            spark, str(tmp_path), output_dir=str(tmp_path / "out"), **options
        )

    return append_and_run


def crash_after_one_write(patch: pytest.MonkeyPatch) -> None:
    def inject_crash(write):
        def write_and_crash(*args, **kwargs):
            write(*args, **kwargs)
            raise OSError("The machine went away.")

        return write_and_crash

    for sink, method in [(Table, "append"), (Table, "replace"), (MessageLog, "append")]:
        patch.setattr(sink, method, inject_crash(getattr(sink, method)))


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_stream_matches_reference_after_reordering_redelivery_crash_and_compaction(
    deliver, sample_dir, monkeypatch, name
):
    monkeypatch.setitem(KeyedTable.__init__.__kwdefaults__, "compact_after", 2)
    input_rows = stored_rows(sample_dir, INPUT_TABLE_BY_JOB[name])
    random.Random(5).shuffle(input_rows)
    chunk_size = len(input_rows) // 5

    deliver(name, input_rows[: 2 * chunk_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        crash_after_one_write(patch)
        deliver(name, input_rows[chunk_size : 4 * chunk_size])
    assert_same_rows(
        deliver(name, input_rows[4 * chunk_size :] + input_rows[:chunk_size]),
        run_reference_sql(name, sample_dir),
    )


def test_late_page_view_merges_two_sessions(deliver):
    def make_page_view(offset: int, viewed_at: str) -> dict:
        return message(
            "raw_ecom_page_views", offset, {"visitor_id": "v", "viewed_at": viewed_at}
        )

    job_name = "stream_page_view_sessions"
    page_views = [
        make_page_view(1, "2025-01-05T23:30:00"),
        make_page_view(2, "2025-01-06T00:30:00"),
        make_page_view(3, "2025-01-06T01:00:00.000001"),
    ]
    assert deliver(job_name, page_views).count() == 3
    assert rows(
        deliver(job_name, [make_page_view(4, "2025-01-06T00:00:00"), page_views[0]])
    ) == [
        ("v", at("2025-01-05T23:30"), at("2025-01-06T00:30"), 3),
        ("v", at("2025-01-06T01:00:00.000001"), at("2025-01-06T01:00:00.000001"), 1),
    ]


def test_late_order_retracts_unmatched_item_row(deliver):
    job_name = "stream_order_item_match"
    order = {"order_id": 1}
    item_message = message("raw_ecom_order_items", 1, order, "2025-01-06 00:30")
    assert rows(deliver(job_name, [item_message]), "order_offset", "lag_seconds") == [
        (None, None)
    ]
    order_times = ["2025-01-05 23:30", "2025-01-06 01:30:00.000001"]
    order_messages = [
        message("raw_ecom_orders", offset, order, time)
        for offset, time in enumerate(order_times)
    ]
    assert rows(deliver(job_name, order_messages), "order_offset", "lag_seconds") == [
        (0, 3600.0)
    ]


def test_splitting_skewed_join_key_emits_each_order_item_pair_once(
    deliver, monkeypatch
):
    monkeypatch.setattr(order_matching, "PAIRS_PER_LANE", 10)
    job_name = "stream_order_item_match"
    order = {"order_id": 1}
    deliver(
        job_name,
        [message("raw_ecom_order_items", offset, order) for offset in range(12)],
    )
    matched_df = deliver(
        job_name, [message("raw_ecom_orders", offset, order) for offset in range(5)]
    )
    assert rows(matched_df, "item_offset", "order_offset") == [
        (item_offset, order_offset)
        for item_offset in range(12)
        for order_offset in range(5)
    ]


def test_stale_message_does_not_restore_deleted_row(deliver):
    job_name = "stream_latest_state"
    table = "raw_crm_contacts"
    deliver(
        job_name,
        [
            message(table, offset, {"__deleted": "true"}, "2025-01-02", key)
            for offset, key in enumerate("ab")
        ],
    )
    state_df = deliver(
        job_name,
        [
            message(table, 8, {}, "2025-01-01", "a"),
            message(table, 9, {}, "2025-01-03", "b"),
        ],
    )
    assert rows(state_df, "message_key", "kafka_offset") == [("b", 9)]


def test_refund_retracts_daily_revenue(deliver):
    job_name = "stream_daily_revenue"
    table = "raw_ecom_orders"
    order = {
        "order_id": 1,
        "order_date": "2024-01-01",
        "status": "completed",
        "total_amount": 10,
    }
    assert rows(
        deliver(job_name, make_raw_rows(table, order)),
        "channel",
        "order_count",
        "revenue",
    ) == [(None, 1, 10)]
    assert (
        rows(
            deliver(
                job_name,
                make_raw_rows(table, order | {"status": "refunded"}, first_offset=1),
            )
        )
        == []
    )


def test_interrupted_batch_replays_unchanged_with_different_batch_size(
    deliver, monkeypatch
):
    job_name = "stream_daily_revenue"
    completed_order = {"order_date": "2024-01-01", "status": "completed"}
    orders = [
        completed_order | {"order_id": n, "total_amount": 10**n} for n in range(3)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        crash_after_one_write(patch)
        deliver(job_name, make_raw_rows("raw_ecom_orders", *orders), batch_rows=1)
    assert rows(deliver(job_name, []), "order_count", "revenue") == [(3, 111)]


@pytest.mark.parametrize(
    "form, mode, name",
    [
        (watermarked.distinct_deliveries, "append", "stream_dedupe_deliveries"),
        (watermarked.hourly_changes, "complete", "stream_changes_per_hour"),
    ],
)
def test_watermarked_queries_match_reference_for_data_within_watermark_delay(
    spark, tiny_dir, tmp_path, form, mode, name
):
    messages = stored_rows(tiny_dir, "topic_messages")
    for start in range(0, len(messages), 500):
        append_input_file(tmp_path, "topic_messages", messages[start : start + 500])
    stream_df = form(
        InputTable(spark, str(tmp_path), "topic_messages").stream(about_rows=1),
        timedelta(days=40),
    )
    writer = (
        stream_df.writeStream.format("memory")
        .queryName(name)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert_same_rows(spark.table(name), run_reference_sql(name, tiny_dir))
