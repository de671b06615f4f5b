"""Detect raw rows that incremental runs have not yet processed.

A load-time watermark alone misses late-arriving rows, such as those from a slow batch, a copied file or a table
whose typed load ran late. Instead, each run stores a checksum per load day with its write, and the next run resumes
from the earliest day whose checksum changed. Checksums read three narrow columns, and only rows from that day
onward are parsed.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER
from martloom.functions.times import truncate_to_day, instant


def load_checksums(raw: DataFrame) -> dict[str, str]:
    """Compute a checksum (row count and hash) for each load day."""
    checksum = F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(*LOAD_ORDER)))
    return dict(
        raw.groupBy(truncate_to_day("loaded_at").cast("string"))
        .agg(checksum)
        .dropna()
        .collect()
    )


def unconsumed_filter(
    current_checksums: Mapping[str, str], consumed_checksums: Mapping[str, str]
) -> Column:
    """Return a filter for rows loaded on or after the earliest changed day.

    If any row for a key passes the filter, so does that key's latest row.
    """
    changed_days = [
        day
        for day, checksum in current_checksums.items()
        if consumed_checksums.get(day) != checksum
    ]
    return (
        F.col("loaded_at") >= instant(date.fromisoformat(min(changed_days)))
        if changed_days
        else F.lit(False)
    )
