"""Incrementally loaded daily ad fact tables.

Each load takes the ad ``reports`` and their underlying ``raw`` rows. It checkpoints what it has consumed so that the
next load parses only the load dates with new rows.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.times import truncate_to_month
from martloom.models import ads
from martloom.models.consumption import load_checksums, unconsumed_filter
from martloom.models.staging import filter_loaded_before
from martloom.operators.joins import union_all
from martloom.sinks.tables import KeyedTable, Table


def ad_month_partitioning() -> dict[str, Column]:
    """Return the monthly partition spec for the daily ad tables."""
    return {"ad_month": truncate_to_month("ad_date")}


class AppendOnlyAdFact:
    """Daily ad fact table that appends only dates after its high-water mark, the latest stored ``ad_date``.

    Stored dates are immutable, so late-arriving records and restatements for those dates are ignored until the
    table is rebuilt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=ad_month_partitioning())

    def load(self, reports: DataFrame, raw: DataFrame) -> None:
        (max_ad_date,), checksums = self._table.greatest("ad_date"), load_checksums(raw)
        if max_ad_date is None:
            self._table.replace(ads.daily_performance(reports), note=checksums)
        elif checksums != (consumed := self._table.last_note()):
            new_reports = reports.filter(
                unconsumed_filter(checksums, consumed)
                & (F.col("ad_date") > max_ad_date)
            )
            self._table.append(ads.daily_performance(new_reports), note=checksums)

    def catch_up(
        self, reports: DataFrame, raw: DataFrame, backfill_times: Iterable[datetime]
    ) -> None:
        """Backfill each earlier run from the records loaded before its run time, then run the current load."""
        for run_time in sorted(backfill_times):
            self.load(
                filter_loaded_before(reports, run_time),
                filter_loaded_before(raw, run_time),
            )
        self.load(reports, raw)

    def rebuild(self, reports: DataFrame) -> None:
        self._table.replace(ads.daily_performance(reports))

    def read(self) -> DataFrame:
        return self._table.read()


class RestatedAdFact:
    """Ad fact table holding the latest pull per date and ad set, with a lookback window to capture restatements."""

    def __init__(self, spark: SparkSession, path: str):
        # Disable compaction so dates before the lookback window are never rewritten.
        self._table = KeyedTable(
            spark,
            path,
            ads.AD_KEY,
            partition_by=ad_month_partitioning(),
            compact_after=None,
        )

    def load(
        self, reports: DataFrame, raw: DataFrame, lookback_days: int, run_name: str = ""
    ) -> None:
        """Upsert records dated after the latest stored date minus ``lookback_days``.

        A named run is applied only once. A run with the same raw rows and lookback as the previous one changes no data.
        """
        if lookback_days < 0:
            raise ValueError("lookback_days cannot be negative.")
        checkpoint = {"lookback_days": lookback_days, "consumed": load_checksums(raw)}
        previous = self._table.last_note()
        if checkpoint == previous and not run_name:
            return
        (max_ad_date,) = self._table.greatest("ad_date")
        if max_ad_date is not None:
            # Rescan all load dates if the lookback grew, since it now covers late records that earlier runs skipped.
            consumed = (
                previous["consumed"]
                if previous and lookback_days <= previous["lookback_days"]
                else {}
            )
            unconsumed = reports.filter(
                unconsumed_filter(checkpoint["consumed"], consumed)
            )
            reports = self._candidates(unconsumed, max_ad_date, lookback_days)
        run_number = F.lit(self._table.write_count() + 1)
        checkpoint |= {"run_name": run_name} if run_name else {}
        self._table.upsert(
            ads.get_latest_pulls(reports).withColumn("last_run", run_number),
            run_name,
            checkpoint,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *ads.AD_KEY, *ads.AD_NAMES, *ads.AD_MEASURES, "extracted_at", "last_run"
        )

    def _candidates(
        self, unconsumed: DataFrame, max_ad_date: date, lookback_days: int
    ) -> DataFrame:
        """Union the new and existing records within the lookback window for deduplication."""
        cutoff_date = F.date_sub(F.lit(max_ad_date), lookback_days)
        in_lookback = F.col("ad_date") > cutoff_date
        existing = self._table.read(
            in_lookback & (F.col("ad_month") >= truncate_to_month(cutoff_date))
        )
        return union_all([unconsumed.filter(in_lookback), existing])
