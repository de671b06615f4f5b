"""Streaming jobs that write each message exactly once."""

import logging
from collections import Counter
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import MESSAGE_SCHEMA
from martloom.sinks.message_log import MessageLog
from martloom.sinks.raw_zone import RAW_TABLES, RawZone, target_table
from martloom.streaming.job import StreamJob

log = logging.getLogger(__name__)


class Landing(StreamJob):
    """Lands topic messages in the raw zone at ``<folder>/raw``. ``landed`` counts this instance's rows per table.

    Rows are stamped with their write time, unless ``loaded_at`` overrides it.
    """

    name = "landing"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        existing_tables: Mapping[str, DataFrame] | None = None,
        loaded_at: datetime | None = None,
    ):
        super().__init__(spark, folder)
        self.zone = RawZone(spark, f"{folder}/raw", existing_tables)
        self.zone.create_missing_tables()
        self.landed: Counter[str] = Counter()
        self._loaded_at = loaded_at

    def merge(self, batch: DataFrame, label: str) -> None:
        row_counts = self.zone.land(batch, self._loaded_at)
        self.landed += row_counts
        log.info(
            "Landed %d rows, %d in this run: %s",
            row_counts.total(),
            self.landed.total(),
            dict(row_counts),
        )

    def read(self) -> DataFrame:
        return self.zone.rows()


class DistinctDeliveries(StreamJob):
    """Deduplicates messages from all topics and stores them unchanged."""

    name = "distinct_deliveries"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = MessageLog(
            spark,
            f"{folder}/messages",
            MESSAGE_SCHEMA,
            "target",
            [*RAW_TABLES, "unlisted"],
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "target", F.coalesce(target_table(), F.lit("unlisted"))
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        with self._log.unseen(batch) as new_messages:
            self._log.append(new_messages)

    def read(self) -> DataFrame:
        return self._log.read().drop("target")
