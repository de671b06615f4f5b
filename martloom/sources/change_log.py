"""Change data capture (CDC): flatten ``{before, after, op}`` envelopes into topic messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds import CHANGE_TOPICS, DELETE_FLAG
from martloom.functions.payloads import (
    extract_json_value,
    with_pushdown_barrier,
    with_parsed_json,
)

SNAPSHOT_READ = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"
# Deduplication key for change events, which may be captured more than once.
CHANGE_ID = ("source_name", "log_position")


def captured_tables() -> dict[str, list[str]]:
    """Return the captured tables by source database, parsed from ``<source>.<table>`` topic names."""
    tables_by_source: dict[str, list[str]] = {}
    for topic in CHANGE_TOPICS:
        source, _, table = topic.partition(".")
        tables_by_source.setdefault(source, []).append(table)
    return tables_by_source


def change_topic() -> Column:
    return F.concat_ws(".", "source_name", "source_table")


def with_change(envelopes: DataFrame) -> DataFrame:
    """Replace ``envelope`` with a ``change`` struct containing the ``op`` and the ``row`` image.

    ``row`` is the before image for deletes and the after image otherwise, or null if the envelope is invalid.
    Its fields are variants, so the source table's schema is not needed.
    """
    before, after = (
        extract_json_value("envelope", path, "map<string, variant>")
        for path in (".before", ".after")
    )
    op = F.col("op")
    row_image = F.when(op == DELETE, before).when(
        op.isin(SNAPSHOT_READ, INSERT, UPDATE), after
    )
    parsed_df = with_parsed_json(envelopes, "envelope", "envelope").withColumn(
        "op", extract_json_value("envelope", ".op", "string")
    )
    return with_pushdown_barrier(
        parsed_df, "change", F.struct(op, row_image.alias("row"))
    ).drop("op", "envelope")


def unwrap_changes(
    envelopes: DataFrame, allowlist: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one message per distinct change event, for the tables that ``allowlist`` lists per source.

    Each message is the row image plus the delete flag. Tombstones, unknown operations and envelopes
    without a row image are dropped.
    """
    allowlist = captured_tables() if allowlist is None else allowlist
    topics = [
        f"{source}.{table}" for source, tables in allowlist.items() for table in tables
    ]
    allowed_envelopes = envelopes.filter(
        change_topic().isin(topics) & F.col("envelope").isNotNull()
    )

    is_delete = F.col("change.op") == DELETE
    flagged_row = F.map_concat(
        F.map_filter("change.row", lambda name, value: name != DELETE_FLAG),
        F.create_map(F.lit(DELETE_FLAG), is_delete.cast("string").cast("variant")),
    )
    return (
        with_change(allowed_envelopes)
        .filter(F.col("change.row").isNotNull())
        .withColumn("fields", flagged_row)
        .select(
            *CHANGE_ID,
            change_topic().alias("kafka_topic"),
            "record_key",
            "change.op",
            is_delete.alias("deleted"),
            "captured_at",
            F.size("fields").alias("field_count"),
            F.to_json("fields").alias("message_value"),
        )
        .dropDuplicates(list(CHANGE_ID))
    )
