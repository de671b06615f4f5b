"""Intermediate tables that truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame

from martloom.folders import ScratchTable

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize_to_scratch(df: DataFrame) -> ScratchTable:
    """Write a DataFrame to the shared scratch directory.

    Applies two settings unless the session already sets them. Neither affects results:

    - Shuffle files for this write are deleted immediately. Spark would otherwise keep them until the next driver
      garbage collection, and they can be as large as the corpus.
    - Arrow batches are capped at 8 MiB for the rest of the session. With long texts, Spark's default lets every task
      hold several copies of a 64 MiB batch off-heap.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, None) or "8m")
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return ScratchTable(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return ScratchTable(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
