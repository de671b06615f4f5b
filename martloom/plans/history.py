"""SCD Type 2 history jobs for CRM customers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.folders import resolve_output_folder
from martloom.models.history import (
    Snapshot,
    get_timestamped_changes,
    build_full_history,
)
from martloom.models.staging import typed_rows
from martloom.operators.versions import get_versions_as_of
from martloom.run_calendar import Calendar
from martloom.sources.tables import read_table

_PROFILE = ("email", "segment", "lifecycle_stage")


def snap_crm_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Merge customer snapshots, taken now or as of each of ``run_times``, into an SCD Type 2 table.

    Returns one row per version. Each run reads the rows loaded before its run time, and opens a new version only
    when ``updated_at`` has advanced. Repeated or interrupted runs leave the table unchanged.
    """
    raw_df = read_table(spark, data_dir, "raw_crm_customers")
    changes_df = typed_rows(raw_df, "raw_crm_customers")
    snapshot = Snapshot(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/snap_crm_customers",
        "customer_id",
    )
    for run_time in sorted(run_times or Calendar.current().snapshot_times):
        snapshot.take(changes_df, raw_df, run_time)
    return snapshot.read().drop("closed_by")


def snapshot_hard_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_times: Sequence[datetime] | None = None,
    no_overlap: bool = False,
) -> DataFrame:
    """Snapshot customers, closing versions on hard delete and opening new ones on reinsert.

    A deleted customer's version ends at the time of the run that detects the delete. A customer reinserted with an
    earlier ``updated_at`` overlaps that version unless ``no_overlap`` is set.
    """
    raw_df = read_table(spark, data_dir, "raw_crm_customers")
    changes_df = typed_rows(
        raw_df, "raw_crm_customers", ["customer_id", *_PROFILE, "updated_at"]
    )
    path = f"{resolve_output_folder(spark, output_dir)}/snap_live_customers"
    snapshot = Snapshot(
        spark, path, "customer_id", close_deleted=True, no_overlap=no_overlap
    )
    for run_time in sorted(run_times or Calendar.current().snapshot_times):
        snapshot.take(changes_df, raw_df, run_time)
    return snapshot.read().select(
        "customer_id", "version_no", *_PROFILE, "valid_from", "valid_to", "closed_by"
    )


def customer_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the complete SCD Type 2 customer history from the retained change feed in one run.

    Returns one row per customer and update time, each valid until the next update. Unlike a snapshot, this
    includes versions that were created and superseded between two runs.
    """
    return build_full_history(
        get_timestamped_changes(read_table(spark, data_dir, "raw_crm_customers"))
    )


def customers_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_times: Sequence[datetime] | None = None,
    moments: Sequence[datetime] | None = None,
) -> DataFrame:
    """Query the customer snapshot history as of now, or as of each timestamp in ``moments``.

    Any missing snapshots for ``run_times`` are taken first. Returns one row per timestamp and version valid at
    that time.
    """
    history_df = snap_crm_customers(
        spark, data_dir, output_dir=output_dir, run_times=run_times
    )
    moments = moments or Calendar.current().read_back_times
    return get_versions_as_of(
        history_df.select("customer_id", *_PROFILE, "valid_from", "valid_to"), moments
    )
