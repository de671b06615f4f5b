"""Tests for SCD Type 2 customer history."""

import pytest

from martloom.models.history import Snapshot
from martloom.operators.versions import get_versions_as_of
from martloom.plans import history, quality
from tests.support import (
    append_input_file,
    at,
    get_parquet_mtimes,
    get_final_plan,
    make_raw_rows,
    rows,
    write_tables,
)

SNAPSHOT_TIMES = [at("2024-02-01"), at("2024-03-01"), at("2024-04-01")]
VERSION_COLUMNS = ("customer_id", "version_no", "segment", "valid_from", "valid_to")


def make_customer_changes(
    loaded_at: str, *customers: tuple[str | None, str | None, str]
) -> list[dict]:
    """Build raw customer rows from (ID, update time, segment) tuples. The segment ``gone`` marks a delete."""
    payloads = [
        {
            "customer_id": key,
            "updated_at": updated_at,
            "segment": segment,
            "__deleted": str(segment == "gone").lower(),
        }
        for key, updated_at, segment in customers
    ]
    return make_raw_rows("raw_crm_customers", *payloads, loaded_at=loaded_at)


def test_snapshot_adds_version_only_when_updated_at_increases(spark, tmp_path):
    january_rows = make_customer_changes(
        "2024-01-20", ("a", "2024-01-10", "x"), ("b", "2024-01-10", "x")
    )
    january_rows += make_customer_changes(
        "2024-01-05", ("c", None, "x"), (None, None, "x")
    )
    data_dir = write_tables(tmp_path / "in", raw_crm_customers=january_rows)
    history.snap_crm_customers(
        spark, data_dir, output_dir=str(tmp_path), run_times=SNAPSHOT_TIMES[:1]
    )

    february_rows = make_customer_changes(
        "2024-02-20",
        ("a", "2024-02-10", "y"),
        ("b", "2024-01-10", "y"),
        ("c", "2024-02-10", "y"),
    )
    late_rows = make_customer_changes("2023-12-15", ("d", "2024-01-19", "x"))
    append_input_file(tmp_path / "in", "raw_crm_customers", february_rows + late_rows)
    snapshot_df = history.snap_crm_customers(
        spark, data_dir, output_dir=str(tmp_path), run_times=SNAPSHOT_TIMES
    )
    assert rows(snapshot_df, *VERSION_COLUMNS) == [
        ("a", 1, "x", at("2024-01-10"), at("2024-02-10")),
        ("a", 2, "y", at("2024-02-10"), None),
        ("b", 1, "x", at("2024-01-10"), None),
        ("c", 1, "x", None, None),
        ("d", 1, "x", at("2024-01-19"), None),
    ]
    assert len(set(rows(snapshot_df, "scd_id"))) == 5
    as_of_change_df = get_versions_as_of(snapshot_df, [at("2024-02-10")])
    assert rows(as_of_change_df, "customer_id", "segment") == [
        ("a", "y"),
        ("b", "x"),
        ("d", "x"),
    ]

    mtimes_before = get_parquet_mtimes(tmp_path)
    history.snap_crm_customers(
        spark, data_dir, output_dir=str(tmp_path), run_times=SNAPSHOT_TIMES
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "no_overlap, reopened_at", [(False, "2024-01-10"), (True, "2024-03-01")]
)
def test_hard_delete_closes_version_and_reinsert_opens_new_version(
    spark, tmp_path, no_overlap, reopened_at
):
    changes = [
        *make_customer_changes("2024-01-05", ("quiet", "2024-01-01", "x")),
        *make_customer_changes(
            "2024-01-20", ("a", "2024-01-10", "x"), ("never", "2024-01-10", "gone")
        ),
        *make_customer_changes("2024-02-20", ("a", "2024-02-10", "gone")),
        *make_customer_changes("2024-03-20", ("a", "2024-01-10", "y")),
    ]
    data_dir = write_tables(tmp_path, raw_crm_customers=changes)
    snapshot_df = history.snapshot_hard_deletes(
        spark, data_dir, run_times=SNAPSHOT_TIMES, no_overlap=no_overlap
    )
    assert rows(snapshot_df, *VERSION_COLUMNS, "closed_by") == [
        ("a", 1, "x", at("2024-01-10"), at("2024-03-01"), "delete"),
        ("a", 2, "y", at(reopened_at), None, None),
        ("quiet", 1, "x", at("2024-01-01"), None, None),
    ]


def test_snapshot_applies_late_rows_unless_superseded_by_later_load(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        raw_crm_customers=make_customer_changes("2024-01-20", ("a", "2024-01-10", "x")),
    )
    history.snapshot_hard_deletes(
        spark, data_dir, output_dir=str(tmp_path), run_times=SNAPSHOT_TIMES[:1]
    )
    append_input_file(
        tmp_path / "in",
        "raw_crm_customers",
        make_customer_changes(
            "2023-12-01", ("a", "2024-01-15", "gone"), ("b", None, "y")
        ),
    )
    snapshot_df = history.snapshot_hard_deletes(
        spark, data_dir, output_dir=str(tmp_path), run_times=SNAPSHOT_TIMES[:2]
    )
    assert rows(snapshot_df, *VERSION_COLUMNS) == [
        ("a", 1, "x", at("2024-01-10"), None),
        ("b", 1, "y", None, None),
    ]


def test_merge_closes_key_missing_from_full_source_state(spark, tmp_path):
    source_df = spark.range(2).selectExpr(
        "string(id) AS key", "TIMESTAMP_NTZ '2024-01-01' AS updated_at"
    )
    snapshot = Snapshot(spark, str(tmp_path), "key", close_deleted=True)
    snapshot.merge(source_df, SNAPSHOT_TIMES[0])
    for run_time in SNAPSHOT_TIMES[1:]:
        snapshot.merge(source_df.filter("key = '0'"), run_time)
    assert rows(snapshot.read(), "key", "valid_to", "closed_by") == [
        ("0", None, None),
        ("1", SNAPSHOT_TIMES[1], "delete"),
    ]


def test_snapshot_shuffles_only_latest_versions_of_incoming_keys(spark, tmp_path):
    source_df = spark.range(100).selectExpr(
        "string(id) AS key", "TIMESTAMP_NTZ '2024-01-01' AS updated_at"
    )
    snapshot = Snapshot(spark, str(tmp_path), "key")
    snapshot.merge(source_df)
    plan = get_final_plan(
        snapshot.changes(
            source_df.filter("key = '7'"), SNAPSHOT_TIMES[0], is_complete=False
        )
    )
    plan_above_scan, scan = plan.split("FileScan")
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )
    assert "NOT succeeded" in scan


def test_jobs_default_to_current_time(spark, tmp_path, real_clock):
    data_dir = write_tables(
        tmp_path,
        raw_crm_customers=make_customer_changes("2025-06-15", ("a", "2025-06-10", "x")),
    )
    assert rows(
        history.customers_as_of(spark, data_dir), "customer_id", "valid_from"
    ) == [("a", at("2025-06-10"))]
    assert set(rows(quality.source_freshness(spark, data_dir), "status")) == {
        ("error",)
    }


def test_merge_rejects_duplicate_keys_and_leaves_snapshot_unchanged(spark, tmp_path):
    source_df = spark.sql("SELECT 'a' AS key, TIMESTAMP_NTZ '2024-01-01' AS updated_at")
    Snapshot(spark, str(tmp_path), "key").merge(source_df)
    with pytest.raises(Exception, match="one row per non-null key, but a has 2"):
        Snapshot(spark, str(tmp_path), "key").merge(source_df.union(source_df))
    assert rows(
        Snapshot(spark, str(tmp_path), "key").read(), "key", "version_no", "valid_to"
    ) == [("a", 1, None)]


def test_full_history_orders_by_update_time_not_arrival_time(spark, tmp_path):
    changes = [
        *make_customer_changes(
            "2024-01-20", ("a", "2024-01-15", "replaced"), ("a", None, "undated")
        ),
        *make_customer_changes(
            "2024-01-21", ("a", "2024-01-15", "y"), ("a", "2024-01-10", "x")
        )
        * 2,
    ]
    assert rows(
        history.customer_full_history(
            spark, write_tables(tmp_path, raw_crm_customers=changes)
        ),
        *VERSION_COLUMNS
    ) == [
        ("a", 1, "x", at("2024-01-10"), at("2024-01-15")),
        ("a", 2, "y", at("2024-01-15"), None),
    ]
