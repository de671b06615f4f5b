"""Base class and partitioning helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.folders import cached
from martloom.sources.tables import InputTable
from martloom.streaming.batches import Batches, with_file_positions


class BatchLimitReached(Exception):
    """Raised to stop a run at its batch limit, leaving the next batch for the following run."""


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in ``folder``.

    Spark checkpoints to the same folder and commits only after a batch is merged. A crash therefore replays
    the batch, so :meth:`merge` must be idempotent, even after a partial run.
    """

    # Name of the job's subfolder when several jobs share an output folder.
    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._batch_scope = ExitStack()

    def select(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, label: str) -> None:
        """Merge one batch into the job's tables. A replay has the same rows and the same ``label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the current batch is merged."""
        return self._batch_scope.enter_context(cached(df))

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the job in the background. The stream's source is responsible for limiting the batch size.

        The query stops after processing all available data, unless ``every`` sets a trigger interval.
        """

        def merge_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
            self._merge_batch(micro_batch, self._label(batch_id))

        return self._start(self.select(stream), merge_micro_batch, "progress", every)

    def run(self, stream: DataFrame, every: timedelta | None = None) -> DataFrame:
        """Like :meth:`start`, but wait for the query to terminate and return the result."""
        return self._result_after(self.start(stream, every))

    def catch_up(
        self,
        table: InputTable,
        batch_rows: int | None = None,
        max_batches: int | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge a table's new rows, at most ``batch_rows`` at a time, and return the result.

        The run stops early after ``max_batches``. Both limits may change between runs. A table compacted since the
        last run is reprocessed in full, which like any redelivery does not affect the result.
        """
        if batch_rows is not None and batch_rows < 1:
            raise ValueError("batch_rows must be at least 1.")
        batches_merged = 0

        def merge_batch(batch: DataFrame, label: str) -> None:
            nonlocal batches_merged
            self._merge_batch(self.select(prepare(batch)), label)
            batches_merged += 1

        def merge_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
            with Batches(
                micro_batch, f"{self.folder}/batches", self._label(batch_id)
            ) as batches:
                while batches.remain():
                    if batches_merged == max_batches:
                        raise BatchLimitReached
                    batches.merge_next(merge_batch, batch_rows)

        stream = with_file_positions(table.stream(batch_rows))
        return self._result_after(
            self._start(stream, merge_micro_batch, f"progress{table.generation}")
        )

    def _label(self, batch_id: int) -> str:
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"

    def _merge_batch(self, batch: DataFrame, label: str) -> None:
        with self._batch_scope:
            self.merge(batch, label)

    def _start(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        checkpoint: str,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = stream.writeStream.trigger(**trigger).foreachBatch(sink)
        return writer.start(checkpointLocation=f"{self.folder}/{checkpoint}")

    def _result_after(self, query: StreamingQuery) -> DataFrame:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if BatchLimitReached.__name__ not in str(error):
                raise
        finally:
            query.stop()
        return self.read()


def week_of(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "week")


def week_partitioning(timestamp_col: str) -> dict[str, Column]:
    """Return a weekly partition spec, so a batch only has to read a table's recent partitions."""
    return {"week": week_of(F.col(timestamp_col))}


def week_partition_filter(
    batch: DataFrame, timestamp_col: str, margin: timedelta = timedelta(0)
) -> Column:
    """Return a filter for the :func:`week_partitioning` partitions within ``margin`` of the batch's timestamps."""
    timestamp = F.col(timestamp_col).cast("timestamp_ntz")
    weeks = F.sequence(
        week_of(timestamp - margin),
        week_of(timestamp + margin),
        F.expr("INTERVAL 7 DAYS"),
    )
    return F.col("week").isin(
        batch.select(F.explode(weeks).alias("week"))
        .agg(F.collect_set("week"))
        .first()[0]
    )
