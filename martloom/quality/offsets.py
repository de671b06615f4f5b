"""Kafka offset checks that detect duplicate and missing messages in the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.folders import materialize
from martloom.functions.arithmetic import bit_mask, zero_if_null
from martloom.operators.joins import filter_by_keys, union_with_label, union_all
from martloom.sinks.message_log import get_scan_scope
from martloom.sinks.raw_zone import RAW_TABLES, route, target_table

_PARTITION_KEY = ("raw_table", "kafka_partition")
_OFFSET_KEY = (*_PARTITION_KEY, "kafka_offset")
OFFSETS_PER_SCAN = 2**22


def deduplicate_messages(raw: DataFrame) -> DataFrame:
    """Return the earliest copy of each message in a raw table, with its number of ``copies``.

    Partial aggregation merges duplicates before the shuffle. Each output partition is sorted by load time
    to enable data skipping in later scans.
    """
    content = F.struct("record_key", "record_value", "kafka_topic")
    messages = raw.groupBy("kafka_partition", "kafka_offset").agg(
        F.min_by(content, "loaded_at").alias("content"),
        F.min("loaded_at").alias("loaded_at"),
        F.count("*").alias("copies"),
    )
    sorted_messages = messages.sortWithinPartitions("loaded_at")
    return sorted_messages.select(
        "content.*", "kafka_partition", "kafka_offset", "loaded_at", "copies"
    )


def find_offset_gaps(
    raw_rows: DataFrame, offsets_per_scan: int = OFFSETS_PER_SCAN
) -> DataFrame:
    """Return each range of missing offsets between two landed offsets, per ``raw_table`` and Kafka partition.

    One partition can hold most of a table, so its offset ranges are scanned in fixed-width blocks. Only each
    block's minimum and maximum offsets are then compared to find the gaps that cross block boundaries.
    """
    ranges = _contiguous_offset_ranges(raw_rows).withColumn(
        "block", F.expr(f"kafka_offset DIV {offsets_per_scan}")
    )
    block_bounds = ranges.groupBy(*_PARTITION_KEY, "block").agg(
        F.min("kafka_offset").alias("kafka_offset"), F.max("last").alias("last")
    )

    def with_gap_start(df: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*_PARTITION_KEY, *extra_keys).orderBy(
            "kafka_offset"
        )
        return df.select(
            *_OFFSET_KEY, (F.lag("last").over(window) + 1).alias("first_missing")
        )

    gaps = with_gap_start(ranges, "block").union(with_gap_start(block_bounds))
    gaps = materialize(gaps.filter("first_missing < kafka_offset"))
    rows_after_gaps = filter_by_keys(raw_rows, gaps.select(*_OFFSET_KEY))
    resume_times = rows_after_gaps.groupBy(*_OFFSET_KEY).agg(
        F.min("loaded_at").alias("resumed_at")
    )
    return gaps.join(resume_times, list(_OFFSET_KEY)).selectExpr(
        *_PARTITION_KEY,
        "first_missing",
        "kafka_offset - 1 AS last_missing",
        "kafka_offset - first_missing AS missing_count",
        "resumed_at",
    )


def _contiguous_offset_ranges(raw_rows: DataFrame) -> DataFrame:
    """Return contiguous ranges from ``kafka_offset`` to ``last``, using bitmaps to shuffle 64 offsets as one row."""
    bitmap = F.bit_or(bit_mask("kafka_offset")).alias("present")
    bitmaps = raw_rows.groupBy(
        *_PARTITION_KEY, F.expr("kafka_offset & -64 AS base")
    ).agg(bitmap)

    def bit_positions_sql(bits: str) -> str:
        return f"filter(sequence(0, 63), place -> bit_get({bits}, place) = 1)"

    starts_sql = bit_positions_sql("present & ~shiftleft(present, 1)")
    ends_sql = bit_positions_sql("present & ~shiftrightunsigned(present, 1)")
    ranges_sql = f"zip_with({starts_sql}, {ends_sql}, (one, other) -> struct(base + one AS kafka_offset, base + other AS last))"
    return bitmaps.selectExpr(*_PARTITION_KEY, f"inline({ranges_sql})")


def reconcile_landing(
    given: DataFrame,
    before: DataFrame,
    after: DataFrame,
    messages: DataFrame,
    appended_counts: Mapping[str, int],
) -> DataFrame:
    """Reconcile the row counts of a landing run for each raw table.

    ``before`` and ``after`` are the sink's rows before and after the run, and ``appended_counts`` is what it
    reported writing. All three are counted independently, so lost or duplicated rows show up as a mismatch.
    The ``given`` rows were landed externally and do not change, so they are counted once for both totals.
    """
    stored = union_with_label(
        {"given": given, "before": before, "after": after}, "part"
    )
    exists_before = F.col("part") != "after"
    exists_after = F.col("part") != "before"
    partition_stats = stored.groupBy(*_PARTITION_KEY).agg(
        F.count_if(exists_before).alias("rows_before"),
        F.count_if(exists_after).alias("rows_after"),
        F.max(F.when(exists_before, F.col("kafka_offset"))).alias("landed_through"),
    )
    partition_stats = materialize(partition_stats)
    # A message above its partition's highest landed offset cannot be a redelivery, so skip validating its payload.
    incoming = materialize(
        route(_filter_to_landed_offsets(messages, partition_stats)).select(*_OFFSET_KEY)
    )
    existing_in_scope = union_all([given, before]).filter(
        get_scan_scope(incoming, "raw_table").condition
    )
    labeled_offsets = union_with_label(
        {"before": existing_in_scope.select(*_OFFSET_KEY), "offered": incoming}, "seen"
    )
    is_redelivered = (
        F.some(F.col("seen") == "before") & F.some(F.col("seen") == "offered")
    ).cast("int")
    redelivery_flags = labeled_offsets.groupBy(*_OFFSET_KEY).agg(
        is_redelivered.alias("already_landed")
    )
    reported_counts = [
        F.struct(F.lit(name), F.lit(appended_counts.get(name, 0)).cast("bigint"))
        for name in RAW_TABLES
    ]
    counts = union_all(
        [
            partition_stats,
            redelivery_flags,
            before.sparkSession.range(1).select(
                F.inline(F.array(*reported_counts)).alias("raw_table", "rows_appended")
            ),
        ]
    )
    count_columns = ("rows_before", "already_landed", "rows_appended", "rows_after")
    totals = counts.groupBy("raw_table").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in count_columns)
    )
    return totals.filter(F.col("raw_table").isin(*RAW_TABLES))


def _filter_to_landed_offsets(
    messages: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Keep messages at or below their partition's ``landed_through`` offset. Broadcasts one row per partition."""
    max_offsets = partition_stats.select(
        "raw_table",
        F.col("kafka_partition").alias("landed_partition"),
        "landed_through",
    )
    same_partition = (target_table() == F.col("raw_table")) & F.expr(
        "kafka_partition <=> landed_partition"
    )
    return messages.join(
        F.broadcast(max_offsets),
        same_partition & F.expr("kafka_offset <= landed_through"),
        "left_semi",
    )
