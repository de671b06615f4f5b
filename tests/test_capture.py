"""Tests for CDC envelope unwrapping, replication and backfill. The malformed envelopes are synthetic."""

import json

import duckdb
import pytest
from pyspark.sql import DataFrameReader

from martloom.feeds import CHANGE_TOPICS, PRIMARY_KEYS, TOPIC_BY_RAW_TABLE
from martloom.models.graph import Models
from martloom.plans.capture import (
    capture_status,
    cdc_orders_replica,
    cdc_unwrap_changes,
    database_backfill,
    source_database_backfill,
)
from martloom.plans.warehouse import sources_to_warehouse
from martloom.sinks.backfill import Backfill, backfill_and_follow
from martloom.sources.change_log import CHANGE_ID, unwrap_changes
from martloom.sources.databases import range_predicates, range_starts_query
from tests.support import (
    append_input_file,
    serialize_payload,
    assert_same_rows,
    at,
    make_input_df,
    rows,
    run_reference_sql,
    write_tables,
)

ORDERS_TOPIC = TOPIC_BY_RAW_TABLE["raw_ecom_orders"]


def make_cdc_row(
    position: int, envelope, table: str = "ecommerce_source.orders"
) -> dict:
    return {
        "source_name": "ecommerce",
        "source_table": table,
        "log_position": position,
        "envelope": serialize_payload(envelope),
        "captured_at": at("2025-01-20"),
    }


def change(
    position: int, op: str, order_id: int | None, status: str = "pending"
) -> dict:
    return make_cdc_row(
        position,
        {
            "op": op,
            "before" if op == "d" else "after": {
                "order_id": order_id,
                "status": status,
            },
        },
    )


ROW_IMAGE = {
    "id": 2**70,
    "note": None,
    "text": 'é "x"\n',
    "nested": {"list": [1, None, {}]},
    "price": 0.1,
}
EDGE_CASE_ENVELOPES = [
    *[make_cdc_row(1, {"op": "c", "after": ROW_IMAGE})] * 2,
    make_cdc_row(
        2, {"op": "d", "before": {"id": 1, "__deleted": "false"}, "after": None}
    ),
    make_cdc_row(3, None),
    make_cdc_row(4, {"op": "t", "after": {"id": 1}}),
    make_cdc_row(5, {"op": "u", "before": {"id": 1}, "after": [1]}),
    make_cdc_row(6, '{"op":"c","after":{"id":1}'),
    make_cdc_row(7, {"op": "c", "after": {"id": 1}}, "ecommerce_source.Orders"),
    make_cdc_row(8, {"op": "r", "after": {}}, "ecommerce_source.products"),
]


def test_unwrap_preserves_all_fields_and_flags_deletes(spark):
    unwrapped_df = unwrap_changes(
        make_input_df(spark, "cdc_envelopes", EDGE_CASE_ENVELOPES)
    )
    messages = rows(unwrapped_df, "log_position", "field_count", "message_value")
    assert [
        (position, count, json.loads(value)) for position, count, value in messages
    ] == [
        (1, 6, ROW_IMAGE | {"__deleted": "false"}),
        (2, 2, {"id": 1, "__deleted": "true"}),
        (8, 1, {"__deleted": "false"}),
    ]


def test_unwrap_filters_tables_by_allowlist(spark):
    allowlist = {
        "ecommerce": ["ecommerce_source.products"],
        "crm": ["ecommerce_source.orders"],
    }
    assert rows(
        unwrap_changes(
            make_input_df(spark, "cdc_envelopes", EDGE_CASE_ENVELOPES), allowlist
        ),
        "log_position",
    ) == [(8,)]


def test_capture_status_accounts_for_every_envelope(spark, tmp_path):
    data_dir = write_tables(tmp_path, cdc_envelopes=EDGE_CASE_ENVELOPES)
    assert rows(
        capture_status(spark, data_dir).drop("source_name", "last_captured_at")
    ) == [
        ("ecommerce_source.Orders", False, 0, 1, 0, 0, 0, 0, 7),
        ("ecommerce_source.orders", True, 0, 1, 0, 1, 1, 3, 6),
        ("ecommerce_source.products", True, 1, 0, 0, 0, 0, 0, 8),
    ]


def test_unwrapped_sample_messages_match_row_images(spark, sample_dir, tmp_path):
    messages_df = cdc_unwrap_changes(spark, sample_dir, output_dir=str(tmp_path))
    row_images = run_reference_sql("change_images", sample_dir)
    assert_same_rows(
        messages_df.drop("field_count", "message_value"),
        row_images.drop_columns("image"),
    )
    assert [
        json.loads(value)
        for *_, value in rows(messages_df, *CHANGE_ID, "message_value")
    ] == [
        json.loads(image) | {"__deleted": json.dumps(deleted)}
        for *_, deleted, image in rows(row_images, *CHANGE_ID, "deleted", "image")
    ]
    assert len(list(tmp_path.glob("change_topics/*/kafka_topic=*"))) == 8


def test_replica_handles_late_duplicate_and_out_of_order_changes(spark, tmp_path):
    first_batch = [
        change(5, "u", 1, "shipped"),
        change(7, "d", 2),
        change(4, "c", None),
    ]
    first_batch += [change(9, "r", 1), change(3, "r", 3)]
    data_dir = write_tables(tmp_path / "in", cdc_envelopes=first_batch)
    cdc_orders_replica(spark, data_dir, output_dir=str(tmp_path))
    append_input_file(
        tmp_path / "in",
        "cdc_envelopes",
        [change(2, "c", 1), change(6, "c", 2), change(8, "u", 4, "completed")],
    )
    replica_df = cdc_orders_replica(spark, data_dir, output_dir=str(tmp_path))
    assert rows(replica_df, "order_id", "status", "last_op", "log_position") == [
        ("1", "shipped", "u", 5),
        ("3", "pending", "r", 3),
        ("4", "completed", "u", 8),
    ]


def test_warehouse_matches_replica_regardless_of_arrival_order(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    for batch in [
        [
            change(20, "u", 1, "refunded"),
            change(5, "u", 2, "shipped"),
            change(9, "r", 2),
            change(2, "r", 3),
        ],
        [
            change(15, "u", 1, "completed"),
            change(30, "r", 1),
            change(1, "u", 3, "completed"),
            change(4, "r", 4),
        ],
    ]:
        append_input_file(tmp_path / "in", "cdc_envelopes", batch)
        sources_to_warehouse(spark, data_dir, output_dir=str(tmp_path))
    expected = [
        ("1", "refunded"),
        ("2", "shipped"),
        ("3", "completed"),
        ("4", "pending"),
    ]
    assert rows(spark.table("stg_ecom_orders"), "order_id", "status") == expected
    assert rows(cdc_orders_replica(spark, data_dir), "order_id", "status") == expected


def test_backfill_lands_full_snapshot_and_changes_exactly_once(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        report_df = source_database_backfill(
            spark, sample_dir, output_dir=str(tmp_path)
        )
    change_log = run_reference_sql("change_images", sample_dir).to_pylist()
    expected = []
    for topic, raw_table in CHANGE_TOPICS.items():
        events = sorted(
            (row["op"] != "r", row["log_position"], row)
            for row in change_log
            if row["kafka_topic"] == topic
        )
        is_live_by_key = {
            str(json.loads(row["image"]).get(PRIMARY_KEYS[raw_table])): not row[
                "deleted"
            ]
            for *_, row in events
        }
        change_positions = [position for is_change, position, _ in events if is_change]
        live_count = sum(is_live_by_key.values()) - is_live_by_key.get("None", 0)
        expected.append(
            (
                raw_table,
                len(events) - len(change_positions),
                len(change_positions),
                live_count,
                max(change_positions, default=None),
            )
        )
    assert rows(report_df) == sorted(expected)

    landed_rows = rows(
        Backfill(spark, f"{tmp_path}/backfill").zone.rows(),
        "kafka_topic",
        "kafka_offset",
        "record_value",
    )
    assert {
        (topic, position): json.loads(value) for topic, position, value in landed_rows
    } == {
        (row["kafka_topic"], row["log_position"]): json.loads(row["image"])
        | {"__deleted": json.dumps(row["deleted"])}
        for row in change_log
    }


def test_backfill_switches_to_cdc_and_resync_recovers_missed_changes(spark, tmp_path):
    def run_backfill(
        position: int, source_rows: list[tuple], changes: list[dict]
    ) -> list[tuple]:
        tables = {
            ORDERS_TOPIC: spark.createDataFrame(
                source_rows, "order_id bigint, status string"
            )
        }
        envelopes_df = make_input_df(spark, "cdc_envelopes", changes)
        report_df = backfill_and_follow(
            tables, {"ecommerce": position}, envelopes_df, str(tmp_path)
        )
        return rows(report_df, "snapshot_rows", "change_rows", "stored_rows")

    def read_staged_orders() -> list[tuple]:
        backfill = Backfill(spark, str(tmp_path))
        models = Models(
            backfill.zone.table, drop_deleted=True, change_order=backfill.change_order()
        )
        return rows(models.orders(), "order_id", "status")

    initial_rows = [(1, "shipped"), (2, "pending")]
    change_log = [change(10, "c", 1), change(30, "u", 2, "completed")]
    assert run_backfill(20, initial_rows, change_log) == [(2, 1, 3)]
    assert run_backfill(20, initial_rows, change_log) == [(0, 0, 3)]
    assert read_staged_orders() == [("1", "shipped"), ("2", "completed")]

    assert run_backfill(90, [(2, "refunded")], [*change_log, change(95, "c", 3)]) == [
        (2, 1, 6)
    ]
    assert read_staged_orders() == [("2", "refunded"), ("3", "pending")]


@pytest.mark.parametrize(
    "key",
    ["range * range", "'C' || range", "IF(range % 2 = 0, 'O''Neil', 'C') || range"],
)
@pytest.mark.parametrize("size", [0, 1, 100])
def test_key_ranges_cover_source_table_exactly_once(key, size):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE customers AS SELECT {key} AS id FROM range({size})")
        starts = [
            start
            for _, start in sorted(
                conn.sql(range_starts_query("customers", "id", 8)).fetchall()
            )
        ]
        partitions = [
            conn.sql(f"FROM customers WHERE {predicate}").fetchall()
            for predicate in range_predicates("id", starts[1:])
        ]
        assert sorted(row for partition in partitions for row in partition) == sorted(
            conn.sql("FROM customers").fetchall()
        )
        assert size < 100 or len(partitions) >= 4


def test_jdbc_backfill_reads_all_tables_by_key_range(spark, tmp_path, monkeypatch):
    conn, urls_read = duckdb.connect(), set()
    for topic, raw_table in CHANGE_TOPICS.items():
        _, schema, table = topic.split(".")
        conn.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        conn.sql(
            f"CREATE TABLE {schema}.{table} AS SELECT range AS {PRIMARY_KEYS[raw_table]} FROM range(100)"
        )

    def read_from_duckdb(reader, url, table, predicates=("true",)):
        urls_read.add((url, "public." in table))
        query = " UNION ALL ".join(
            f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
        )
        return spark.createDataFrame(conn.sql(query).to_arrow_table())

    monkeypatch.setattr(DataFrameReader, "jdbc", read_from_duckdb)
    data_dir = write_tables(
        tmp_path, cdc_envelopes=[change(5, "u", 1), change(6, "u", 1)]
    )
    report_df = database_backfill(
        spark,
        data_dir,
        crm_url="a",
        crm_position=9,
        ecommerce_url="b",
        ecommerce_position=5,
    )
    expected = [
        (topic, 100, int(topic == ORDERS_TOPIC)) for topic in sorted(CHANGE_TOPICS)
    ]
    assert rows(report_df, "kafka_topic", "snapshot_rows", "change_rows") == expected
    assert urls_read == {("a", True), ("b", False)}
