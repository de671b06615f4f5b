"""Typed copies of the raw tables, so downstream jobs can skip payload parsing.

JSON parsing dominates the cost of a model. A typed table stores a raw table's payload fields as columns, so
scans read only the columns and row groups they need. Its folder can be used as an input folder.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.folders import Folder
from martloom.models.staging import typed_rows
from martloom.operators.joins import union_with_label
from martloom.sources.tables import COMPLETION_MARKER, TYPED_SUFFIX, InputTable


def extend_typed_table(raw: InputTable, folder: str) -> None:
    """Incrementally parse new raw files without a shuffle. Spark's file sink appends each exactly once.

    Each compaction of the raw table is parsed into a new folder, which becomes current once it is complete.
    """
    typed_df = typed_rows(raw.stream(), raw.name)
    table_name = raw.name + TYPED_SUFFIX + raw.generation
    checkpoint_path = f"{folder}/progress/{raw.name}{raw.generation}"
    writer = typed_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder}/{table_name}", "parquet", checkpointLocation=checkpoint_path
    ).awaitTermination()
    table_folder = Folder(typed_df.sparkSession, f"{folder}/{table_name}")
    if not table_folder.contains(COMPLETION_MARKER):
        table_folder.write_text(COMPLETION_MARKER, "")


def table_sizes(typed_tables: Mapping[str, DataFrame]) -> DataFrame:
    metrics = (
        F.count("*").alias("typed_rows"),
        F.count_if("deleted").alias("delete_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return union_with_label(
        {name: df.agg(*metrics) for name, df in typed_tables.items()}, "raw_table"
    )
