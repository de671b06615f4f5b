"""Kafka streaming source. Requires Spark's ``spark-sql-kafka`` package on the cluster."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import RAW_TABLE_BY_TOPIC
from martloom.functions.times import from_zoned


def stream_topics(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str] = tuple(RAW_TABLE_BY_TOPIC),
    *,
    batch_rows: int | None = None,
    value_type: str = "string",
) -> DataFrame:
    """Stream messages from the given topics, starting at the earliest offsets unless the query has a checkpoint.

    Use ``value_type="binary"`` for framed Avro values.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    if batch_rows:
        options["maxOffsetsPerTrigger"] = str(batch_rows)
    return spark.readStream.load(format="kafka", **options).select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast(value_type).alias("message_value"),
        from_zoned(F.col("timestamp")).alias("message_time"),
    )
