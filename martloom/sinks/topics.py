"""Metric topics stored as Parquet tables, which can be read by the landing sink or forwarded to a broker."""

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martloom.operators.joins import lookup_join
from martloom.sinks.tables import Table


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


class Topic:
    """A topic of keyless messages, each tagged with its source ``pull_id``."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, value_type: str = "string"
    ):
        self.name = name
        schema = (
            "kafka_topic string, kafka_partition int, kafka_offset bigint, "
            f"message_key string, message_value {value_type}, message_time timestamp_ntz, pull_id bigint"
        )
        self._table = Table(spark, f"{folder}/{name}", schema=schema)
        self._sent = Table(spark, f"{folder}/sent/{name}", schema="pull_id bigint")

    def publish(self, messages: DataFrame) -> int:
        """Atomically append messages from pulls not already in the topic and return the number written.

        ``messages`` must have ``message_value``, ``message_time`` and ``pull_id``. Each Spark partition maps to
        one topic partition and continues from its last offset, so assigning offsets needs no shuffle.
        """
        if self._table.exists():
            messages = lookup_join(
                messages,
                self.read().select("pull_id").distinct(),
                ["pull_id"],
                "left_anti",
            )
        messages_with_offsets = messages.select(
            F.lit(self.name).alias("kafka_topic"),
            F.spark_partition_id().alias("kafka_partition"),
            (
                self._next_offset(F.spark_partition_id()) + row_index_in_partition()
            ).alias("kafka_offset"),
            F.lit(None).cast("string").alias("message_key"),
            "message_value",
            "message_time",
            "pull_id",
        )
        observation = Observation()
        self._table.append(
            messages_with_offsets.observe(observation, F.count("*").alias("messages"))
        )
        return observation.get["messages"]

    def send_to_broker(self, bootstrap_servers: str) -> None:
        """Write unsent pulls to Kafka. They are marked as sent only afterwards, giving at-least-once delivery."""
        unsent_messages = lookup_join(
            self.read(), self._sent.read(), ["pull_id"], "left_anti"
        )
        records = unsent_messages.selectExpr(
            "kafka_topic AS topic", "message_value AS value"
        )
        records.write.save(
            format="kafka", **{"kafka.bootstrap.servers": bootstrap_servers}
        )
        self._sent.append(unsent_messages.select("pull_id").distinct())

    def read(self) -> DataFrame:
        return self._table.read()

    def _next_offset(self, partition: Column) -> Column:
        if not self._table.exists():
            return F.lit(0)
        end_offsets = dict(
            self.read()
            .groupBy("kafka_partition")
            .agg(F.max("kafka_offset") + 1)
            .collect()
        )
        offsets_json = json.dumps(
            [
                end_offsets.get(index, 0)
                for index in range(max(end_offsets, default=0) + 1)
            ]
        )
        return F.coalesce(
            F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), partition),
            F.lit(0),
        )
