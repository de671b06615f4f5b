"""Month-by-channel aggregations with subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The aggregation level of a cube row, indexed by its grouping id.
_GRAINS = ("month_channel", "month", "channel", "total")


def month_channel_cube(
    df: DataFrame, month_col: str, channel_col: str, *measures: Column
) -> DataFrame:
    """Aggregate by month and channel, with subtotals for each and a grand total; ``grain`` identifies the level.

    A cube expands every input row into four, so pre-aggregate ``df`` by both columns.
    """
    grain = F.get(F.lit(list(_GRAINS)), F.grouping_id().cast("int")).alias("grain")
    cube_df = df.cube(month_col, channel_col).agg(grain, *measures)
    return cube_df.select(
        "grain", *(name for name in cube_df.columns if name != "grain")
    )
