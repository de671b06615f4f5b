"""Freshness checks for the raw tables."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.labels import first_matching_label
from martloom.functions.times import instant, seconds_between
from martloom.operators.joins import union_with_label

# Warning and error thresholds for the time since a feed's last load.
WARN_AFTER = timedelta(hours=1)
ERROR_AFTER = timedelta(hours=6)


def freshness_status(
    age_seconds: Column, warn_after: timedelta, error_after: timedelta
) -> Column:
    """Classify an age as ``pass``, ``warn`` or ``error``. A null age is an error."""
    thresholds = {"pass": warn_after, "warn": error_after}
    within_error_limit = age_seconds <= error_after.total_seconds()
    rules = [
        (status, within_error_limit & (age_seconds <= limit.total_seconds()))
        for status, limit in thresholds.items()
    ]
    return first_matching_label(rules, "error")


def table_freshness(
    raw_tables: Mapping[str, DataFrame],
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row per table with its last load time, age and status. Only ``loaded_at`` is scanned."""
    last_loads = {
        name: df.agg(F.max("loaded_at").alias("last_loaded_at"))
        for name, df in raw_tables.items()
    }
    age_seconds = seconds_between(F.col("last_loaded_at"), instant(as_of)).cast(
        "double"
    )
    return union_with_label(last_loads, "raw_table").withColumns(
        {
            "age_seconds": age_seconds,
            "status": freshness_status(age_seconds, warn_after, error_after),
        }
    )
