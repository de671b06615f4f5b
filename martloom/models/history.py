"""Customer history, rebuilt from the retained change feed or maintained through periodic snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER
from martloom.folders import cached
from martloom.functions.times import utc_now
from martloom.models import staging
from martloom.models.consumption import load_checksums, unconsumed_filter
from martloom.operators.latest import latest_per_key
from martloom.operators.versions import chain_versions, snapshot_changes
from martloom.sinks.tables import KeyedTable, time_label

TRACKED_FIELDS = (
    "email",
    "company",
    "industry",
    "segment",
    "lifecycle_stage",
    "lead_source",
)
CHANGE_FIELDS = ("customer_id", "updated_at", *TRACKED_FIELDS)
VERSION_KEY = ("customer_id", "valid_from")
HISTORY_COLUMNS = (
    "customer_id",
    "version_no",
    *TRACKED_FIELDS,
    "deleted",
    "valid_from",
    "valid_to",
)


def get_timestamped_changes(raw: DataFrame) -> DataFrame:
    """Return customer changes with a non-null ID and update time, renaming ``updated_at`` to ``valid_from``."""
    changes = staging.typed_rows(raw, "raw_crm_customers", CHANGE_FIELDS)
    return changes.withColumnRenamed("updated_at", "valid_from").dropna(
        subset=VERSION_KEY
    )


def deduplicate_versions(changes: DataFrame) -> DataFrame:
    """Keep the last loaded change for each customer and update time."""
    return latest_per_key(changes, VERSION_KEY, LOAD_ORDER)


def build_full_history(changes: DataFrame) -> DataFrame:
    """Build the full version history from the change feed, including versions that periodic snapshots would miss."""
    return chain_versions(deduplicate_versions(changes), "customer_id").select(
        *HISTORY_COLUMNS
    )


class Snapshot:
    """SCD Type 2 history table. Each run atomically writes only the versions it opens or closes.

    See :func:`~martloom.operators.versions.snapshot_changes` for the merge logic and its two options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        *,
        close_deleted: bool = False,
        no_overlap: bool = False
    ):
        self._key = key
        self._close_deleted = close_deleted
        self._no_overlap = no_overlap
        # Each run adds at most one version per key, so there are no hot keys. Superseded versions go in a
        # separate partition because later runs do not need them.
        partitioning = {"succeeded": F.col("closed_by").eqNullSafe("update")}
        self._table = KeyedTable(
            spark,
            path,
            [key, "version_no"],
            shuffle_by=[key],
            partition_by=partitioning,
        )

    def take(self, changes: DataFrame, raw: DataFrame, run_time: datetime) -> None:
        """Snapshot the source as of ``run_time``, given its ``raw`` table and the ``changes`` parsed from it.

        Keys without new rows cannot have changed, so only load dates with new rows are parsed, and only the
        latest versions of their keys are shuffled.
        """
        if self._table.has_write(time_label(run_time)):
            return
        checksums = load_checksums(staging.filter_loaded_before(raw, run_time))
        unconsumed = staging.filter_loaded_before(changes, run_time).filter(
            unconsumed_filter(checksums, self._table.last_note())
        )
        latest = latest_per_key(
            unconsumed.dropna(subset=self._key), [self._key], LOAD_ORDER
        )
        state = latest.drop("kafka_offset", "kafka_partition")
        with cached(state if self._close_deleted else state.drop("deleted")) as updates:
            self._table.upsert(
                self.changes(updates, run_time, is_complete=False),
                time_label(run_time),
                checksums,
            )

    def merge(self, state: DataFrame, run_time: datetime | None = None) -> None:
        """Merge the full source state as of ``run_time`` (default: now). A given ``run_time`` is applied only once."""
        self._table.upsert(
            self.changes(state, run_time or utc_now(), is_complete=True),
            time_label(run_time),
        )

    def changes(
        self, state: DataFrame, run_time: datetime, is_complete: bool
    ) -> DataFrame:
        """Return the versions a run would write. Missing keys can be detected only when ``is_complete`` is true."""
        keys = None if is_complete else state.select(self._key)
        return snapshot_changes(
            state,
            (
                self._table.read(~F.col("succeeded"), keys)
                if self._table.exists()
                else None
            ),
            self._key,
            close_deleted_at=run_time if self._close_deleted else None,
            no_overlap=self._no_overlap,
        )

    def read(self) -> DataFrame:
        """Return all versions with a surrogate key, ``scd_id``."""
        version_key = F.concat_ws("|", F.col("version_no").cast("string"), self._key)
        return self._table.read().withColumn("scd_id", F.md5(version_key))
