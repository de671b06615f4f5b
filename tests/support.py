"""Test helpers for building small input tables and comparing results."""

import json
import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martloom.cli import discover_jobs
from martloom.feeds import TOPIC_BY_RAW_TABLE
from martloom.plans import sql
from martloom.sources.tables import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def serialize_payload(payload) -> str | None:
    return (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_raw_rows(
    table: str, *payloads, loaded_at: str = "2024-01-01", first_offset: int = 0
) -> list[dict]:
    """Build raw rows at consecutive offsets. Dict payloads are serialized to JSON; strings are used as is."""
    return [
        {
            "record_key": "",
            "record_value": serialize_payload(payload),
            "kafka_topic": TOPIC_BY_RAW_TABLE[table],
            "kafka_partition": 0,
            "kafka_offset": offset,
            "loaded_at": at(loaded_at),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def message(
    table: str, offset: int, payload, time: str = "2025-01-01", key: str | None = None
) -> dict:
    """Build a Kafka message for a raw table's topic. If ``table`` is not a raw table, use it as the topic name."""
    return {
        "kafka_topic": TOPIC_BY_RAW_TABLE.get(table, table),
        "kafka_partition": 0,
        "kafka_offset": offset,
        "message_key": key,
        "message_value": serialize_payload(payload),
        "message_time": at(time),
    }


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows), INPUT_SCHEMAS[name])


def append_input_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to an input table to simulate newly arrived data."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores file names that start with an underscore, so a running stream never reads a partial file.
    pq.write_table(make_input_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(target)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables, create all other input tables empty, and return the data directory."""
    for name in INPUT_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_jobs(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run jobs concurrently, since stage scheduling overhead dominates the run time on small tables."""
    jobs = discover_jobs()

    def run(name: str) -> pa.Table:
        return jobs[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in names}


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        values,
        key=lambda row: [(value is not None, _round_float(value)) for value in row],
    )


def records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory."""
    return {
        file: file.stat().st_mtime_ns
        for file in directory.rglob("*.parquet")
        if file.is_file()
    }


def _round_float(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected)):
        assert all(map(_is_close, got, wanted)), f"{got} is not {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
