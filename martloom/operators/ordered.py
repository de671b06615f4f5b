"""Skew-resistant ordered window functions that split hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which stalls on a guest account that
holds a third of all orders. :func:`with_window_columns` uses that standard window for regular keys, and
computes the same results for hot keys in three steps:

1. Range-partition their rows by key and sort order, splitting each key into normally sized slices.
2. Aggregate each slice of each key, and compute its carry: the value it needs from the key's other slices.
3. Evaluate the window within each slice and combine the result with the carry.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martloom.folders import materialize

# Approximate row count at which a key is hot. Counts are estimated by sampling 1 in _ROWS_PER_SAMPLED_ROW rows.
HOT_KEY_ROWS = 5_000
_ROWS_PER_SAMPLED_ROW = 100

_START = Window.unboundedPreceding
_HERE = Window.currentRow
_END = Window.unboundedFollowing


class SlicedFunction(NamedTuple):
    """A window function decomposed so that it can be evaluated per slice."""

    # Builds the partial aggregate for one slice, given the sort columns as a struct.
    summary: Callable[[Column], Column]
    # Builds a slice's carry from the partial aggregates, given the window over the key's slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Builds a row's result, given the carry (null if there is none) and the window within the slice.
    value: Callable[[Column, WindowSpec], Column]


def running_sum(amount: Column | str) -> SlicedFunction:
    """Compute the cumulative sum of a non-null amount, including the current row."""
    return SlicedFunction(
        lambda sort_key: F.sum(amount),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, -1)),
        lambda carry, window: F.sum(amount).over(window.rowsBetween(_START, _HERE))
        + F.coalesce(carry, F.lit(0)),
    )


def group_sum(amount: Column | str) -> SlicedFunction:
    """Sum a non-null amount over the whole group."""
    return SlicedFunction(
        lambda sort_key: F.sum(amount),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, _END))
        - summary,
        lambda carry, window: F.sum(amount).over(window.rowsBetween(_START, _END))
        + F.coalesce(carry, F.lit(0)),
    )


def row_number_in_group() -> SlicedFunction:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def group_size() -> SlicedFunction:
    return group_sum(F.lit(1))


def lag_value(column: str) -> SlicedFunction:
    """Get the column's value in the previous row. Wrapping it in a struct distinguishes a null from a missing row."""
    return SlicedFunction(
        lambda sort_key: F.max_by(F.struct(column), sort_key),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: F.coalesce(F.lag(F.struct(column)).over(window), carry)[
            column
        ],
    )


def lead_value(column: str) -> SlicedFunction:
    """Get the column's value in the next row."""
    return SlicedFunction(
        lambda sort_key: F.min_by(F.struct(column), sort_key),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.coalesce(F.lead(F.struct(column)).over(window), carry)[
            column
        ],
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one window column per keyword argument, partitioned by ``keys`` and sorted by ascending ``order_by``.

    ``order_by`` must be unique within a key. Null is treated like any other key value.
    """
    df = materialize(df)
    hot_hashes = _hot_key_hashes(df, keys)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = {
        name: function.value(F.lit(None), key_window)
        for name, function in functions.items()
    }
    regular_df = df.filter(~is_hot).withColumns(window_cols)
    return (
        regular_df.unionByName(
            _apply_sliced_windows(df.filter(is_hot), keys, order_by, functions)
        )
        if hot_hashes
        else regular_df
    )


def _hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hottest keys, at most one per shuffle partition.

    Keys beyond that limit cannot be larger than an average partition. Sampling only decides which code path
    a key takes; both paths return every row with the same values.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_counts_df = (
        df.sample(1 / _ROWS_PER_SAMPLED_ROW, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys_df = sample_counts_df.filter(
        F.col("count") * _ROWS_PER_SAMPLED_ROW >= HOT_KEY_ROWS
    )
    return [
        key_hash
        for key_hash, _ in hot_keys_df.orderBy(F.desc("count")).take(num_partitions)
    ]


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, SlicedFunction],
) -> DataFrame:
    # Range boundaries come from a sample, so materialize to give every step the same partitioning.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keyed_df = sliced_df.withColumn("_group", F.struct(*keys))
    carry_names = {name: f"_carried_{name}" for name in functions}

    summaries_df = keyed_df.groupBy("_group", "_slice").agg(
        *(
            function.summary(F.struct(*order_by)).alias(carry_names[name])
            for name, function in functions.items()
        )
    )
    carry_window = Window.partitionBy("_group").orderBy("_slice")
    carries_df = summaries_df.withColumns(
        {
            carry_names[name]: function.carry(F.col(carry_names[name]), carry_window)
            for name, function in functions.items()
        }
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    window_cols = [
        function.value(F.col(carry_names[name]), slice_window).alias(name)
        for name, function in functions.items()
    ]
    # Safe to broadcast: one carry per hot key plus one per range boundary is at most two per shuffle partition.
    return keyed_df.join(F.broadcast(carries_df), ["_group", "_slice"], "left").select(
        *df.columns, *window_cols
    )
