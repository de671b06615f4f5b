"""Bulk reads of source tables over JDBC. Requires the database's JDBC driver jar on the cluster."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

# Number of key-range partitions per table read. Each uses one task and one connection.
READ_RANGES = 64


def read_source_table(
    spark: SparkSession, url: str, table: str, key: str, num_ranges: int = READ_RANGES
) -> DataFrame:
    """Read a table in equal-sized primary-key ranges. Unlike Spark's JDBC partitioning, this supports string keys."""
    starts = spark.read.jdbc(
        url, f"({range_starts_query(table, key, num_ranges)}) starts"
    ).collect()
    return spark.read.jdbc(
        url,
        table,
        predicates=range_predicates(key, [start for _, start in sorted(starts)][1:]),
    )


def range_starts_query(table: str, key: str, num_ranges: int) -> str:
    """Build a query for each range's number and first key. The database sorts the keys, so its collation applies."""
    ntile_query = f"SELECT {key}, ntile({num_ranges}) OVER (ORDER BY {key}) AS range_no FROM {table}"
    return f"SELECT range_no, min({key}) AS first_key FROM ({ntile_query}) numbered GROUP BY range_no"


def range_predicates(key: str, bounds: Sequence[int | str]) -> list[str]:
    """Build non-overlapping predicates that cover every key. ``bounds`` must be in ascending order.

    String escaping differs between databases, so bounds that would need escaping are skipped.
    """
    literals = [
        f"'{b}'" if isinstance(b, str) else str(b)
        for b in bounds
        if not set(str(b)) & set("'\\")
    ]
    if not literals:
        return ["1 = 1"]
    inner_predicates = (
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)
    )
    return [f"{key} < {literals[0]}", *inner_predicates, f"{key} >= {literals[-1]}"]
