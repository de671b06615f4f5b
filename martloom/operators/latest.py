"""Select the latest or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order_by``. Null keys are kept, and nulls sort last.

    Spark optimizes the rank filter into a window group limit that also runs before the shuffle, so each task
    emits at most ``n`` rows per key regardless of its input size. This keeps hot keys from causing skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.filter(F.col("_rank") <= n).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values."""
    return top_per_key(df, keys, order_by, 1)
