"""Skew-resistant join and union helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.folders import ScratchTable

BROADCAST_LIMIT_BYTES = 128 * 2**20
PAIRS_PER_LANE = 2**22
_BYTES_PER_BROADCAST_ROW = 64
_MAX_IN_LIST_KEYS = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from a
    shuffle. A lookup table just aggregated by the same keys would reuse its partitioning, leaving the hot
    key in one task. Adding a hash of the keys to the join forces the shuffle that AQE needs.
    """
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(
            f"The keys {list(keys)} need the same types on both sides, or their hashes differ."
        )
    hash_col = "_key_hash"
    while hash_col in {name.lower() for name in df.columns + lookup_df.columns}:
        hash_col += "_"
    hashed_df, hashed_lookup_df = (
        side.withColumn(hash_col, F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, [hash_col, *keys], how).drop(hash_col)


@contextmanager
def in_lanes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_lane: int = PAIRS_PER_LANE,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield both sides of an inner or left join with a salt column, ``lane``, to add to the join keys.

    AQE detects skew from a join's input size, not from the row pairs a key produces. Each key's ``left`` rows are
    therefore hashed into enough salt buckets for its pair count, and its ``right`` rows are replicated to every
    bucket. The salted DataFrames are valid only inside the ``with`` block.
    """
    keys_df = union_with_label(
        {"left": left.select(*keys), "right": right.select(*keys)}, "side"
    )
    left_count, right_count = (
        F.count_if(F.col("side") == side) for side in ("left", "right")
    )
    required_buckets = F.least(
        left_count, F.ceil(left_count / pairs_per_lane * right_count)
    )
    with ScratchTable(
        keys_df.groupBy(*keys).agg(required_buckets.alias("lanes")).filter("lanes > 1")
    ) as hot_keys_df:
        num_buckets = F.coalesce("lanes", F.lit(1))
        salted_df = left.join(hot_keys_df, list(keys), "left").withColumn(
            "lane", F.pmod(F.xxhash64(*left.columns), num_buckets)
        )
        replicated_df = right.join(hot_keys_df, list(keys), "left").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        yield salted_df.drop("lanes"), replicated_df.drop("lanes")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``.

    The keys are broadcast if their estimated size is within ``limit_bytes``, which avoids shuffling ``df``;
    otherwise both sides are shuffled. In both cases, min/max predicates are pushed down to the scan of ``df``.
    A short list of single-column keys also adds an IN predicate, to skip Parquet pages with no matching key.
    """
    range_cols = [
        name for name, dtype in keys_df.dtypes if dtype in ("string", "int", "bigint")
    ]
    distinct_keys_df = keys_df.distinct().withColumn(
        "_wanted", F.struct(*keys_df.columns)
    )
    key_count, size_bytes, *ranges = distinct_keys_df.agg(
        F.count("*"),
        F.sum(F.octet_length(F.to_json("_wanted")) + _BYTES_PER_BROADCAST_ROW),
        *(
            F.struct(F.min(name), F.max(name), F.some(F.isnull(name)))
            for name in range_cols
        ),
    ).first()
    for name, (min_value, max_value, has_null) in zip(range_cols, ranges):
        predicate = F.col(name).between(min_value, max_value)
        if keys_df.columns == [name] and key_count <= _MAX_IN_LIST_KEYS:
            predicate &= _in_list_predicate(
                name,
                [
                    value
                    for (value,) in distinct_keys_df.select(name).dropna().collect()
                ],
            )
        df = df.filter(predicate | (F.isnull(name) & F.lit(bool(has_null))))
    strategy = "broadcast" if (size_bytes or 0) <= limit_bytes else "merge"
    return df.join(
        distinct_keys_df.select("_wanted").hint(strategy),
        F.struct(*keys_df.columns) == F.col("_wanted"),
        "left_semi",
    )


def _in_list_predicate(name: str, values: Sequence[str | int]) -> Column:
    """Build the equivalent of ``isin`` in a single JVM call. Strings are hex-encoded to avoid escaping."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in values
    ]
    return F.expr(f"`{name}` IN ({', '.join(literals)})") if literals else F.lit(False)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Apply :func:`union_all`, adding a leading ``label_col`` that identifies each row's source DataFrame."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
