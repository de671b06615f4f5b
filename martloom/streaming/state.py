"""Streaming jobs that maintain the current state or full history of source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import CHANGE_TOPICS, LOAD_ORDER, MESSAGE_ORDER, MESSAGE_SCHEMA
from martloom.functions.payloads import read_payload
from martloom.models import history
from martloom.operators.joins import union_all
from martloom.operators.latest import latest_per_key
from martloom.operators.versions import chain_versions
from martloom.sinks.tables import KeyedTable
from martloom.streaming.job import StreamJob

_SOURCE_ROW_KEY = ("kafka_topic", "message_key")


class LatestState(StreamJob):
    """Maintains the latest CDC message for each source row that is not deleted.

    The table resolves conflicts by message order, so a batch is written without reading existing state.
    Deletes are kept as tombstones, since a late-arriving older message would otherwise restore the row.
    """

    name = "latest_state"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{MESSAGE_SCHEMA}, deleted boolean"
        self._state = KeyedTable(
            spark,
            f"{folder}/state",
            _SOURCE_ROW_KEY,
            newest_by=MESSAGE_ORDER,
            schema=schema,
        )

    def select(self, stream: DataFrame) -> DataFrame:
        changes = stream.filter(
            F.col("kafka_topic").isin(*CHANGE_TOPICS) & (F.col("message_key") != "")
        )
        return (
            read_payload(changes, {}, source="message_value", keep=stream.columns)
            .filter("is_object")
            .drop("is_object")
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        self._state.upsert(latest_per_key(batch, _SOURCE_ROW_KEY, MESSAGE_ORDER), label)

    def read(self) -> DataFrame:
        active_rows = self._state.read().filter(~F.col("deleted"))
        return active_rows.select(
            *_SOURCE_ROW_KEY,
            "message_value",
            "kafka_partition",
            "kafka_offset",
            "message_time",
        )


class CustomerHistory(StreamJob):
    """Maintains the SCD Type 2 history of raw customer rows.

    Each batch recomputes the version history of its customers, so late-arriving changes are inserted in
    order. Only new or changed versions are written.
    """

    name = "customer_history"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"customer_id string, {', '.join(f'{name} string' for name in history.TRACKED_FIELDS)}, "
            "deleted boolean, loaded_at timestamp_ntz, kafka_offset bigint, kafka_partition int, "
            "version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz"
        )
        self._versions = KeyedTable(
            spark, f"{folder}/history", history.VERSION_KEY, schema=schema
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return history.get_timestamped_changes(stream)

    def merge(self, batch: DataFrame, label: str) -> None:
        changes = self.keep(batch)
        position = F.struct("version_no", "valid_to")
        stored = self._versions.read(matching=changes.select("customer_id"))
        candidates = union_all(
            [
                changes,
                stored.withColumn("stored_place", position).drop(
                    "version_no", "valid_to"
                ),
            ]
        )
        # Prefer the stored version over a redelivered duplicate.
        versions = latest_per_key(
            candidates, history.VERSION_KEY, [*LOAD_ORDER, "stored_place"]
        )
        changed_versions = chain_versions(versions, "customer_id").filter(
            ~position.eqNullSafe(F.col("stored_place"))
        )
        self._versions.upsert(changed_versions.drop("stored_place"), label)

    def read(self) -> DataFrame:
        return self._versions.read().select(*history.HISTORY_COLUMNS)
