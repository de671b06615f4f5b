"""The raw landing zone: eleven append-only tables and a dead-letter table."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import (
    MESSAGE_ID,
    RAW_SCHEMA,
    RAW_TABLE_BY_TOPIC,
    TOPIC_BY_RAW_TABLE,
)
from martloom.functions.labels import first_matching_label
from martloom.functions.payloads import is_json, with_pushdown_barrier
from martloom.functions.times import instant, utc_now
from martloom.operators.joins import union_with_label, union_all
from martloom.sinks.message_log import OFFSETS_PER_BLOCK, MessageLog

RAW_TABLES = tuple(RAW_TABLE_BY_TOPIC.values())
DEAD_LETTERS = "dead_letters"


def target_table() -> Column:
    """Return the raw table name for a message's topic, or null for an unlisted topic."""
    table_by_topic = F.map_from_arrays(
        F.lit(list(RAW_TABLE_BY_TOPIC)), F.lit(list(RAW_TABLES))
    )
    return F.try_element_at(table_by_topic, F.col("kafka_topic"))


def route(messages: DataFrame) -> DataFrame:
    """Convert messages to raw rows tagged with their target ``raw_table``, without a load timestamp.

    Unlisted topics and tombstones are dropped. Invalid JSON is routed to the dead-letter table.
    """
    is_routable = (
        F.col("kafka_topic").isin(*RAW_TABLE_BY_TOPIC)
        & F.col("message_value").isNotNull()
    )
    destination = F.when(is_json("message_value"), target_table()).otherwise(
        DEAD_LETTERS
    )
    return with_pushdown_barrier(
        messages.filter(is_routable), "raw_table", destination
    ).select(
        "raw_table",
        F.coalesce("message_key", F.lit("")).alias("record_key"),
        F.col("message_value").alias("record_value"),
        *MESSAGE_ID,
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the deduplicated messages excluded from the raw tables, each with its rejection ``reason``."""
    reason = first_matching_label(
        [
            ("unlisted_topic", target_table().isNull()),
            ("tombstone", F.col("message_value").isNull()),
            ("invalid_json", ~is_json("message_value")),
        ]
    )
    return (
        with_pushdown_barrier(messages, "reason", reason)
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(list(MESSAGE_ID))
        .select(*MESSAGE_ID, "reason", "message_key", "message_value", "message_time")
    )


class RawZone:
    """Raw tables stored as Parquet partitions ``<path>/raw_table=<name>``, populated by a single write per batch.

    ``inherited`` holds tables that were ingested elsewhere. They are included in reads and used to
    deduplicate incoming messages, but are never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inherited: Mapping[str, DataFrame] | None = None,
        offsets_per_block: int = OFFSETS_PER_BLOCK,
    ):
        self._log = MessageLog(
            spark,
            path,
            RAW_SCHEMA,
            "raw_table",
            [*RAW_TABLES, DEAD_LETTERS],
            offsets_per_block,
        )
        self._inherited = dict(inherited or {})

    def create_missing_tables(self) -> None:
        self._log.create_missing()

    def land(
        self, messages: DataFrame, loaded_at: datetime | None = None
    ) -> Counter[str]:
        """Append messages not already in their target tables and return the number of new rows per table."""
        # Derive the topic from the table name, ignoring whatever a previous sink stored in the topic column.
        inherited = {
            name: df.withColumn("kafka_topic", F.lit(TOPIC_BY_RAW_TABLE[name]))
            for name, df in self._inherited.items()
        }
        with self._log.unseen(
            route(messages),
            union_with_label(inherited, "raw_table") if inherited else None,
        ) as new_df:
            return self._log.append(
                new_df.withColumn("loaded_at", instant(loaded_at or utc_now()))
            )

    def rows(self, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
        """Return a snapshot of the given raw tables, with each row tagged by its ``raw_table``."""
        inherited = {name: df for name, df in self._inherited.items() if name in tables}
        landed_df = self._log.read(tables)
        return (
            union_all([landed_df, union_with_label(inherited, "raw_table")])
            if inherited
            else landed_df
        )

    def own_rows(self, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
        """Return the same snapshot as :meth:`rows`, excluding inherited rows."""
        return self._log.read(tables)

    def table(self, name: str) -> DataFrame:
        return self.rows([name]).drop("raw_table")

    def dead_letters(self) -> DataFrame:
        return self.table(DEAD_LETTERS)
