"""SCD Type 2 history: one row per version of a key, each valid from ``valid_from`` until ``valid_to``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.arithmetic import zero_if_null
from martloom.functions.times import instant
from martloom.operators.latest import latest_per_key
from martloom.operators.ordered import (
    lead_value,
    with_window_columns,
    row_number_in_group,
)

VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", "closed_by")


def chain_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to rows that are unique by ``key`` and ``valid_from``."""
    history_df = with_window_columns(
        versions_df,
        [key],
        ["valid_from"],
        version_no=row_number_in_group(),
        valid_to=lead_value("valid_from"),
    )
    return history_df.withColumn("version_no", F.col("version_no").cast("int"))


def get_versions_as_of(
    history_df: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the versions valid at each timestamp, with a leading ``as_of`` column. Scans the history once."""
    candidates_df = history_df.select(
        F.explode(F.array(*map(instant, timestamps))).alias("as_of"), "*"
    )
    return candidates_df.filter(
        "valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)"
    )


def snapshot_changes(
    source_df: DataFrame,
    history_df: DataFrame | None,
    key: str,
    *,
    close_deleted_at: datetime | None = None,
    no_overlap: bool = False,
) -> DataFrame:
    """Return the versions that one snapshot run opens or closes, to be upserted by ``key`` and ``version_no``.

    ``source_df`` holds the current row, including ``updated_at``, of every key that may have changed; duplicate
    keys fail the job. A key without an open version gets a new one. A later ``updated_at`` closes the open version
    and opens the next. If ``close_deleted_at`` is set, the open versions of deleted keys are closed at that time.
    A key in ``history_df`` counts as deleted if it is missing from ``source_df`` or flagged in its ``deleted`` column.

    A reinserted key opens a version at its ``updated_at``, which may precede the end of its previous version;
    ``no_overlap`` clamps the new ``valid_from`` to that end.
    """
    fields = [
        name
        for name in source_df.columns
        if close_deleted_at is None or name != "deleted"
    ]
    is_present = F.isnotnull("incoming") & (
        F.lit(True) if fields == source_df.columns else ~F.col("incoming.deleted")
    )
    incoming_df = _require_unique_keys(source_df, key)
    updated_at = F.col("incoming.updated_at")

    def open_version(version_no: Column, valid_from: Column) -> Column:
        return F.struct(
            *(f"incoming.{name}" for name in fields),
            version_no.alias("version_no"),
            valid_from.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.lit(None).cast("string").alias("closed_by"),
        )

    def close_version(valid_to: Column, reason: str) -> Column:
        return (
            F.col("last")
            .withField("valid_to", valid_to)
            .withField("closed_by", F.lit(reason))
        )

    if history_df is None:
        return incoming_df.filter(is_present).select(
            F.inline(F.array(open_version(F.lit(1), updated_at)))
        )

    latest_df = latest_per_key(history_df, [key], ["version_no"]).select(
        key, F.struct(*fields, *VERSION_COLUMNS).alias("last")
    )
    is_open = F.col("last").isNotNull() & F.col("last.closed_by").isNull()
    is_updated = is_present & is_open & (updated_at > F.col("last.updated_at"))
    effective_at = (
        F.greatest(updated_at, "last.valid_from", "last.valid_to")
        if no_overlap
        else updated_at
    )

    closed_version = F.when(is_updated, close_version(effective_at, "update"))
    if close_deleted_at is not None:
        closed_version = closed_version.when(
            is_open & ~is_present, close_version(instant(close_deleted_at), "delete")
        )
    new_version = F.when(
        is_updated | (is_present & ~is_open),
        open_version(zero_if_null("last.version_no") + 1, effective_at),
    )
    joined_df = incoming_df.join(
        latest_df, key, "left" if close_deleted_at is None else "full"
    )
    return joined_df.select(
        F.inline(F.array_compact(F.array(closed_version, new_version)))
    )


def _require_unique_keys(source_df: DataFrame, key: str) -> DataFrame:
    """Return each key with its row as the struct ``incoming``, failing the job on null or duplicate keys.

    The check reuses the shuffle that the merge already needs.
    """
    grouped_df = source_df.groupBy(key).agg(
        F.count("*").alias("rows"), F.first(F.struct(*source_df.columns)).alias("row")
    )
    is_valid = (F.col("rows") == 1) & F.col(key).isNotNull()
    error_message = F.format_string(
        f"A snapshot needs one row per non-null {key}, but %s has %d.", key, "rows"
    )
    return grouped_df.select(
        key,
        F.when(is_valid, F.col("row"))
        .otherwise(F.raise_error(error_message))
        .alias("incoming"),
    )
