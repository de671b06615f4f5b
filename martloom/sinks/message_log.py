"""An append-only Parquet log that stores each message exactly once, even if it is redelivered or arrives late."""

import secrets
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from martloom.feeds import MESSAGE_ID
from martloom.folders import Folder, cached
from martloom.operators.joins import union_all
from martloom.sinks.tables import empty_dataframe

# Blocks of consecutive offsets are assigned round-robin to a fixed number of partition directories.
OFFSETS_PER_BLOCK = 2**22
BLOCKS = 1024
# Each block is split into this many offset ranges so that several tasks can write a high-volume topic in parallel.
_RANGES_PER_BLOCK = 64


class ScanScope(NamedTuple):
    """The partition directories and filter to use when scanning for stored duplicates of a batch of messages."""

    folders: set[str]
    # A predicate that matches every possible duplicate. Its offset bounds enable row group skipping.
    condition: Column


def get_scan_scope(
    messages: DataFrame, split_by: str, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> ScanScope:
    block = _offset_block(offsets_per_block)
    offset_ranges = messages.groupBy(split_by).agg(
        F.collect_set(block), F.min("kafka_offset"), F.max("kafka_offset")
    )
    folders, condition = set(), F.lit(False)
    for name, block_ids, min_offset, max_offset in offset_ranges.collect():
        folders.update(
            f"{split_by}={name}/offset_block={block_id}" for block_id in block_ids
        )
        condition |= (
            (F.col(split_by) == name)
            & F.col("kafka_offset").between(min_offset, max_offset)
            & block.isin(block_ids)
        )
    return ScanScope(folders, condition)


def _offset_block(offsets_per_block: int) -> Column:
    return F.expr(f"pmod(kafka_offset DIV {offsets_per_block}, {BLOCKS})")


class MessageLog:
    """A message store partitioned as ``<split_by>=<name>/offset_block=<n>``, where ``name`` is one of ``splits``.

    Batches are deduplicated against the stored rows, so there is no streaming state to grow or lose, and no
    limit on late data. Offsets increase monotonically, so a batch touches few blocks. Deduplication reads
    only three columns of those blocks, and only the row groups that overlap the batch's offsets.
    A log must always be opened with the same ``offsets_per_block``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: str,
        splits: Sequence[str],
        offsets_per_block: int = OFFSETS_PER_BLOCK,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = empty_dataframe(spark, f"{split_by} string, {schema}")
        self._split_by = split_by
        self._splits = splits
        self._offsets_per_block = offsets_per_block

    def create_missing(self) -> None:
        for name in self._splits:
            self._folder.create_subfolder(f"{self._split_by}={name}")

    def read(self, splits: Sequence[str] | None = None) -> DataFrame:
        """Read the rows currently stored in the given splits, or in all splits by default."""
        existing_folders = set(self._folder.find(f"{self._split_by}=*"))
        requested_folders = (
            f"{self._split_by}={name}" for name in splits or self._splits
        )
        return self._read_folders(
            [folder for folder in requested_folders if folder in existing_folders]
        )

    @contextmanager
    def unseen(
        self, messages: DataFrame, exclude: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield the deduplicated ``messages`` that are neither already stored nor in ``exclude``."""
        stored_blocks = set(self._folder.find(f"{self._split_by}=*/offset_block=*"))
        if not stored_blocks and exclude is None:
            yield self._first_copies(messages, self._empty)
            return
        with cached(messages):
            scope = get_scan_scope(messages, self._split_by, self._offsets_per_block)
            existing_dfs = [
                self._read_folders(sorted(scope.folders & stored_blocks)),
                exclude,
            ]
            existing = union_all(df for df in existing_dfs if df is not None)
            yield self._first_copies(messages, existing.filter(scope.condition))

    def _first_copies(self, messages: DataFrame, existing: DataFrame) -> DataFrame:
        """Drop duplicate and existing messages in one shuffle by offset range, which also partitions the write."""
        existing_keys = existing.select(
            self._split_by, *MESSAGE_ID, F.lit(True).alias("is_held")
        )
        range_id = F.floor(
            F.col("kafka_offset") / (self._offsets_per_block / _RANGES_PER_BLOCK)
        )
        shuffle_keys = (self._split_by, "kafka_topic", "kafka_partition", "stretch")
        combined = (
            union_all([messages, existing_keys])
            .withColumn("stretch", range_id)
            .repartition(*shuffle_keys)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*shuffle_keys, "kafka_offset").orderBy(
                F.desc_nulls_last("is_held")
            )
        )
        return (
            combined.withColumn("copy", row_number)
            .filter("copy = 1 AND is_held IS NULL")
            .select(messages.columns)
        )

    def append(self, messages: DataFrame) -> Counter[str]:
        """Append messages yielded by :meth:`unseen` and return the row counts by split."""
        observation = Observation()
        count_exprs = (
            F.count_if(F.col(self._split_by) == name).alias(name)
            for name in self._splits
        )
        sorted_messages = (
            messages.select(
                *self._empty.columns,
                _offset_block(self._offsets_per_block).alias("offset_block"),
            )
            .sortWithinPartitions(self._split_by, "offset_block", "kafka_offset")
            .observe(observation, *count_exprs)
        )
        writer = sorted_messages.write.mode("append").partitionBy(
            self._split_by, "offset_block"
        )
        # A unique attempt ID prevents this job from committing files that a crashed job left in staging.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self._folder.path)
        return +Counter(observation.get)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(
            *(f"{self._folder.path}/{folder}" for folder in folders)
        ).select(self._empty.columns)
