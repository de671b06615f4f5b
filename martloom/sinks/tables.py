"""Parquet tables with atomic writes, safe against job failures and retries.

Overwriting Parquet in place deletes the old rows before the new ones exist, and plain Parquet has no
``MERGE``. Each write therefore goes to a new subfolder and is committed by Spark's ``_SUCCESS`` marker.
A table consists of its latest replace write and all subsequent writes. This module never deletes data;
:meth:`Table.superseded` lists the folders a retention job may drop. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.folders import Folder
from martloom.operators.joins import filter_by_keys
from martloom.operators.latest import latest_per_key

# Boolean tombstone column that marks a key for deletion in an upsert.
REMOVED = "_removed"

# Size ratio of a keyed table's delta writes to its base write at which compaction rewrites the whole table.
_REWRITE_SHARE = 0.25

Layout = Sequence[str] | Mapping[str, Column]


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def time_label(run_time: datetime | None) -> str:
    """Format a run timestamp as a write label, or return an empty label for None."""
    return f"{run_time:%Y%m%d-%H%M%S-%f}" if run_time else ""


class _WriteFolderName(NamedTuple):
    """The components of a write folder's name."""

    number: str
    mode: str
    label: str
    attempt: str

    @property
    def folder(self) -> str:
        return "write=" + ".".join(self)


class Table:
    """A table that supports atomic replace and append.

    ``partition_by`` lists the partition columns, or maps them to the expressions that derive them. Derived
    columns are hidden, but filters passed to :meth:`read` can use them for partition pruning. If ``schema``
    is given, a missing table reads as empty.

    A ``label`` such as a batch id makes a write idempotent: it is skipped if that label is already committed.
    A write may also include a ``note`` of JSON metadata, which is committed atomically with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Layout = (),
        schema: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._derived = dict(partition_by) if isinstance(partition_by, Mapping) else {}
        self._schema = schema
        committed_folders = (
            marker.split("/")[0] for marker in self._folder.find("write=*/_SUCCESS")
        )
        self._writes = [
            _WriteFolderName(*name.removeprefix("write=").split("."))
            for name in committed_folders
        ]

    def exists(self) -> bool:
        return bool(self._writes)

    def write_count(self) -> int:
        return int(self._writes[-1].number) if self._writes else 0

    def has_write(self, label: str) -> bool:
        return bool(label) and any(write.label == label for write in self._writes)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(where).drop("write")

    def greatest(self, *columns: Column | str) -> tuple:
        """Return each column's maximum since the table was last replaced, or None if it has no values."""
        if not self.exists():
            return (None,) * len(columns)
        return tuple(self._scan(None).agg(*map(F.max, columns)).first())

    def last_note(self) -> dict:
        """Return the latest write's ``note`` metadata, or an empty dict if it has none."""
        path = self._writes and f"{self._writes[-1].folder}/_note.json"
        return (
            json.loads(self._folder.read_text(path))
            if path and self._folder.contains(path)
            else {}
        )

    def replace(
        self, rows: DataFrame, label: str = "", note: Mapping | None = None
    ) -> None:
        self._write(rows, "replace", label, note)

    def append(
        self, rows: DataFrame, label: str = "", note: Mapping | None = None
    ) -> None:
        self._write(rows, "append", label, note)

    def superseded(self) -> list[str]:
        """Return the paths of write folders that are no longer part of the table."""
        live_writes = self._live_writes()
        return [
            f"{self._folder.path}/{write.folder}"
            for write in self._writes
            if write not in live_writes
        ]

    def _live_writes(self) -> list[_WriteFolderName]:
        """Return the live writes. A ``replace`` supersedes all earlier writes; a ``fold`` keeps only the base write."""
        live_writes = []
        for write in self._writes:
            live_writes = {
                "replace": [],
                "fold": live_writes[:1],
                "append": live_writes,
            }[write.mode]
            live_writes.append(write)
        return live_writes

    def _scan(self, where: Column | None) -> DataFrame:
        """Return the stored rows with a ``write`` column that sorts in commit order."""
        if not self.exists():
            if self._schema is None:
                raise FileNotFoundError(f"There is no table at {self._folder.path}.")
            return empty_dataframe(self._spark, self._schema)
        live_writes = self._live_writes()
        schema = StructType.fromJson(
            json.loads(self._folder.read_text(f"{live_writes[-1].folder}/_schema.json"))
        )
        columns = [name for name in schema.names if name not in self._derived]
        reader = self._spark.read.schema(schema.add("write", "string")).option(
            "basePath", self._folder.path
        )
        rows = reader.parquet(
            *(f"{self._folder.path}/{write.folder}" for write in live_writes)
        )
        return (rows if where is None else rows.filter(where)).select(*columns, "write")

    def _write(
        self, rows: DataFrame, mode: str, label: str, note: Mapping | None = None
    ) -> None:
        if label and not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label holds letters, digits and dashes only, unlike {label!r}."
            )
        if self.has_write(label):
            return
        write = _WriteFolderName(
            f"{self.write_count() + 1:010d}", mode, label, uuid.uuid4().hex[:8]
        )
        if self._partition_by:
            # Rebalance to avoid small files while still splitting oversized partitions.
            rows = rows.withColumns(self._derived).hint(
                "rebalance", *self._partition_by
            )
        # Store the schema separately: an empty partitioned write leaves no Parquet file to infer it from.
        self._folder.write_text(f"{write.folder}/_schema.json", rows.schema.json())
        if note:
            self._folder.write_text(f"{write.folder}/_note.json", json.dumps(note))
        writer = rows.write.mode("append").partitionBy(*self._partition_by)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self._folder.path}/{write.folder}")
        self._writes.append(write)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    Reads keep the latest row per key, ordered by ``newest_by`` and then by commit order. Once the table has
    ``compact_after`` live writes, the next upsert first compacts the deltas (all writes but the first) into one.
    The base write holds most of the data and is rewritten only when the deltas reach ``_REWRITE_SHARE`` of its size.

    Reads shuffle by the keys, or by ``shuffle_by`` so that a downstream step can reuse the partitioning.
    ``shuffle_by`` must be a subset of the keys with few rows per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        shuffle_by: Sequence[str] = (),
        compact_after: int | None = 64,
        partition_by: Layout = (),
        schema: str | None = None,
    ):
        super().__init__(spark, path, partition_by=partition_by, schema=schema)
        self._keys = keys
        self._newest_by = newest_by
        self._shuffle_by = shuffle_by
        self._compact_after = compact_after

    def read(
        self, where: Column | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key that satisfies ``where`` and appears in ``matching``.

        Both filters apply before deduplication, so they may reference only key columns and partition columns
        derived from them.
        """
        rows = self._scan(where)
        if not self.exists():
            return rows
        if matching is not None:
            rows = filter_by_keys(rows, matching)
        if len(self._live_writes()) > 1:
            rows = self._newest(
                rows.repartition(*self._shuffle_by) if self._shuffle_by else rows
            )
        return rows.filter(~F.col(REMOVED)).drop("write", REMOVED)

    def upsert(
        self, rows: DataFrame, label: str = "", note: Mapping | None = None
    ) -> None:
        """Insert, update or delete rows by key. Keys must be unique in ``rows`` unless they are being deleted."""
        needs_compaction = (
            self._compact_after is not None
            and len(self._live_writes()) >= self._compact_after
        )
        if needs_compaction and not self.has_write(label):
            self._reduce_writes()
        self.append(rows, label, note)

    def compact(self) -> None:
        """Compact all writes into one, so that reads need no shuffle."""
        self.replace(
            self._in_key_ranges(self._scan(None)).filter(~F.col(REMOVED)),
            note=self.last_note(),
        )

    def _reduce_writes(self) -> None:
        base_size, *delta_sizes = (
            self._folder.size_of(write.folder) for write in self._live_writes()
        )
        if sum(delta_sizes) >= _REWRITE_SHARE * base_size:
            self.compact()
        else:
            is_delta = F.col("write") > ".".join(self._live_writes()[0])
            self._write(
                self._in_key_ranges(self._scan(is_delta)), "fold", "", self.last_note()
            )

    def _in_key_ranges(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key, range-partitioned so that key lookups can skip most files."""
        return self._newest(rows.repartitionByRange(*self._keys)).drop("write")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, [*self._newest_by, "write"])

    def _write(
        self, rows: DataFrame, mode: str, label: str, note: Mapping | None = None
    ) -> None:
        flagged_rows = (
            rows if REMOVED in rows.columns else rows.withColumn(REMOVED, F.lit(False))
        )
        super()._write(flagged_rows, mode, label, note)


def rebuild(rows: DataFrame, path: str, partition_by: Layout = ()) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, partition_by=partition_by)
    table.replace(rows)
    return table.read()
