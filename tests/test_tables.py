"""Tests that table writes are atomic and idempotent, and that scratch data goes to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martloom.folders import materialize, resolve_output_folder, get_scratch_root
from martloom.sinks.tables import REMOVED, KeyedTable, Table, rebuild
from tests.support import get_parquet_mtimes, get_final_plan, rows


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(3))
    failing_df = spark.range(10).selectExpr(
        "IF(id = 9, raise_error('lost executor'), id) AS id"
    )
    with pytest.raises(Exception, match="lost executor"):
        Table(spark, str(tmp_path)).replace(failing_df)

    table = Table(spark, str(tmp_path))
    assert rows(table.read()) == [(0,), (1,), (2,)]
    table.append(spark.range(3, 4))
    assert rows(table.read()) == [(0,), (1,), (2,), (3,)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (rows(snapshot_df), rows(table.read())) == ([(0,), (1,)], [(10,), (11,)])
    assert rows(spark.read.parquet(*table.superseded())) == [(0,), (1,)]


def test_labelled_write_is_idempotent(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(2), "batch-7")
    assert Table(spark, str(tmp_path)).read().count() == 2
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).append(spark.range(2), "../elsewhere")


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert rows(Table(spark, str(tmp_path), schema="id bigint").read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_derived_partition_columns_are_hidden_and_enable_partition_pruning(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by={"decade": F.expr("id DIV 10")})
    table.replace(spark.range(30))
    filtered_df = table.read(F.col("decade") == 2)
    assert rows(filtered_df) == [(i,) for i in range(20, 30)]
    assert "PartitionFilters: [isnotnull(decade" in get_final_plan(filtered_df)


@pytest.mark.parametrize("content", [[], [("a", 1), ("b", 2)]])
def test_partitioned_table_preserves_column_order(spark, tmp_path, content):
    stored_df = rebuild(
        spark.createDataFrame(content, "topic string, id int"), str(tmp_path), ["topic"]
    )
    assert (stored_df.dtypes, rows(stored_df)) == (
        [("topic", "string"), ("id", "int")],
        content,
    )


def test_upserts_update_and_delete_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    schema = f"key string, value int, {REMOVED} boolean"
    table.upsert(
        spark.createDataFrame(
            [("a", 1, False), ("b", 1, False), (None, 1, False)], schema
        )
    )
    initial_mtimes = get_parquet_mtimes(tmp_path)
    table.upsert(
        spark.createDataFrame(
            [("a", 2, False), ("b", None, True), ("never", None, True)], schema
        )
    )
    assert rows(table.read()) == [(None, 1), ("a", 2)]

    table.upsert(spark.createDataFrame([("b", 3, False), (None, 3, False)], schema))
    assert rows(table.read()) == [(None, 3), ("a", 2), ("b", 3)]
    assert len(table.superseded()) == 2
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    table.upsert(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    (base_write_dir,) = tmp_path.iterdir()
    for key, removed in [(0, False), (1, True), (2, False), (3, False)]:
        table.upsert(
            spark.sql(f"SELECT {key}L AS key, 7L AS value, {removed} AS {REMOVED}")
        )
    assert (
        len(table.superseded()) == 4 and str(base_write_dir) not in table.superseded()
    )
    assert rows(KeyedTable(spark, str(tmp_path), ["key"]).read().filter("key < 4")) == [
        (0, 7),
        (2, 7),
        (3, 7),
    ]


def test_key_lookup_pushes_down_range_filter(spark, settings, tmp_path):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100))
    matched_df = table.read(matching=spark.range(90, 120, 5))
    assert rows(matched_df) == [(90,), (95,)]
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,115)" in get_final_plan(
        matched_df
    )
    assert rows(table.read(matching=spark.range(0))) == []


def test_out_of_order_upsert_keeps_latest_record(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by=["time"])
    for time in (5, 3):
        table.upsert(spark.sql(f"SELECT 'a' AS key, {time} AS time"))
    assert rows(table.read()) == [("a", 5)]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert resolve_output_folder(spark, None).startswith(f"{checkpoint_dir}/")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
