"""Avro schemas and a publisher for the CDC topics in the binary wire format."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import (
    CHANGE_TOPICS,
    DELETE_FLAG,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    SOURCE_FIELDS,
)
from martloom.folders import ScratchTable
from martloom.functions.payloads import read_payload
from martloom.operators.joins import union_with_label
from martloom.sinks.backfill import LOG_BYTES_PER_BLOCK, as_messages
from martloom.sinks.message_log import MessageLog
from martloom.sinks.tables import Table
from martloom.sources.avro_messages import encode_framed_record
from martloom.sources.record_schemas import SchemaCatalog, avro_type
from martloom.sources.tables import INPUT_SCHEMAS

_SCHEMA_VERSION, _FIRST_SCHEMA_ID = 1, 1001
_ENVELOPE_COLUMNS = (*MESSAGE_ID, "message_key", "message_time")


def build_avro_schema(raw_table: str) -> str:
    """Build the Avro schema for a source table's changes: its columns and the delete flag, sorted and all nullable."""
    columns = sorted((SOURCE_FIELDS[raw_table] | {DELETE_FLAG: "string"}).items())
    fields = [
        {"name": name, "type": ["null", avro_type(sql_type)], "default": None}
        for name, sql_type in columns
    ]
    return json.dumps(
        {"type": "record", "name": raw_table.removeprefix("raw_"), "fields": fields}
    )


class AvroChangeTopics:
    """File-backed store for the eight CDC topics and their schema registry. Offsets are change log positions."""

    def __init__(self, spark: SparkSession, folder: str):
        schema_rows = [
            (schema_id, f"{topic}-value", _SCHEMA_VERSION, build_avro_schema(raw_table))
            for schema_id, (topic, raw_table) in enumerate(
                CHANGE_TOPICS.items(), _FIRST_SCHEMA_ID
            )
        ]
        registry = Table(spark, f"{folder}/record_schemas")
        registry.append(
            spark.createDataFrame(schema_rows, INPUT_SCHEMAS["record_schemas"]),
            f"version-{_SCHEMA_VERSION}",
        )
        self.catalog = SchemaCatalog(registry.read())
        binary_schema = MESSAGE_SCHEMA.replace(
            "message_value string", "message_value binary"
        )
        target_tables = list(CHANGE_TOPICS.values())
        self._log = MessageLog(
            spark,
            f"{folder}/topics",
            binary_schema,
            "target",
            target_tables,
            LOG_BYTES_PER_BLOCK,
        )

    def publish(self, changes: DataFrame) -> None:
        """Append unwrapped changes to their topics, skipping any that are already published."""
        with ScratchTable(
            as_messages(changes).sortWithinPartitions("kafka_topic")
        ) as messages:
            framed_by_table = {
                raw_table: self._framed(messages, topic)
                for topic, raw_table in CHANGE_TOPICS.items()
            }
            with self._log.unseen(
                union_with_label(framed_by_table, "target")
            ) as new_messages:
                self._log.append(new_messages)

    def read(self) -> DataFrame:
        return self._log.read().drop("target")

    def _framed(self, messages: DataFrame, topic: str) -> DataFrame:
        fields = SOURCE_FIELDS[CHANGE_TOPICS[topic]] | {DELETE_FLAG: "string"}
        topic_messages = messages.filter(F.col("kafka_topic") == topic)
        records = read_payload(
            topic_messages, fields, source="message_value", keep=_ENVELOPE_COLUMNS
        )
        encoded_value = encode_framed_record(
            records, self.catalog.for_topic(topic, _SCHEMA_VERSION)
        )
        return records.select(*_ENVELOPE_COLUMNS, encoded_value.alias("message_value"))
