"""Left outer join of the order item stream to the order stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import MESSAGE_ID, TOPIC_BY_RAW_TABLE
from martloom.functions.payloads import read_payload
from martloom.functions.times import seconds_between, time_bucket_index
from martloom.operators.joins import PAIRS_PER_LANE, in_lanes
from martloom.sinks.tables import REMOVED, KeyedTable
from martloom.streaming.job import StreamJob, week_partitioning, week_partition_filter

MAX_LAG = timedelta(hours=1)

_ITEMS_TOPIC = TOPIC_BY_RAW_TABLE["raw_ecom_order_items"]
_ORDERS_TOPIC = TOPIC_BY_RAW_TABLE["raw_ecom_orders"]
_FIELDS = {"order_id": "string", "product_id": "string", "status": "string"}
_MESSAGE_COLUMNS = (*MESSAGE_ID, "order_id", "message_time")
_MATCH_KEY = ("item_partition", "item_offset", "order_partition", "order_offset")


class OrderItemMatches(StreamJob):
    """Joins each order item message to every order message with the same order ID within ``longest_lag``.

    An unmatched item gets a row with null order columns, which is written immediately and retracted if a match
    arrives later. Spark's built-in stream-stream outer join would require a watermark and drop late data.
    """

    name = "order_item_matches"

    def __init__(
        self, spark: SparkSession, folder: str, longest_lag: timedelta = MAX_LAG
    ):
        super().__init__(spark, folder)
        self._lag = longest_lag
        self._messages = KeyedTable(
            spark,
            f"{folder}/messages",
            _MESSAGE_COLUMNS,
            partition_by=week_partitioning("message_time"),
        )
        schema = (
            "item_partition int, item_offset bigint, order_partition int, order_offset bigint, "
            "order_id string, product_id string, order_status string, lag_seconds double"
        )
        self._matches = KeyedTable(
            spark, f"{folder}/matches", _MATCH_KEY, schema=schema
        )

    def select(self, stream: DataFrame) -> DataFrame:
        messages = stream.filter(F.col("kafka_topic").isin(_ITEMS_TOPIC, _ORDERS_TOPIC))
        parsed = read_payload(
            messages,
            _FIELDS,
            source="message_value",
            keep=[*MESSAGE_ID, "message_time"],
        )
        return parsed.dropna(subset="order_id").drop("deleted", "is_object")

    def merge(self, batch: DataFrame, label: str) -> None:
        messages = batch.withColumn("is_new", F.lit(True))
        if self._messages.exists():
            messages = self.keep(messages)
            stored = self._messages.read(
                week_partition_filter(messages, "message_time", self._lag),
                messages.select("order_id"),
            )
            messages = messages.unionByName(stored.withColumn("is_new", F.lit(False)))
        deduplicated = self.keep(
            messages.groupBy(*batch.columns).agg(F.every("is_new").alias("is_new"))
        )
        with in_lanes(
            *self._items_and_orders(deduplicated), ["order_id", "slot"], PAIRS_PER_LANE
        ) as (items, orders):
            self._matches.upsert(self._changed_matches(items, orders), label)
        # Store the messages last, so a replay still treats them as new.
        self._messages.upsert(deduplicated.filter("is_new").drop("is_new"), label)

    def _items_and_orders(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        # A time bucket in the join key reduces skew from hot orders and limits comparisons to nearby messages.
        bucket = time_bucket_index("message_time", self._lag)
        items = messages.filter(F.col("kafka_topic") == _ITEMS_TOPIC).select(
            "order_id", bucket.alias("slot"), F.struct("*").alias("item")
        )
        orders = messages.filter(F.col("kafka_topic") == _ORDERS_TOPIC).select(
            "order_id",
            F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot"),
            F.struct("*").alias("head"),
        )
        return items, orders

    def _changed_matches(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        lag = seconds_between(F.col("head.message_time"), F.col("item.message_time"))
        keys_match = F.expr(
            "i.order_id = o.order_id AND i.slot = o.slot AND i.lane = o.lane"
        )
        join_condition = keys_match & (F.abs(lag) <= self._lag.total_seconds())
        joined = (
            items.alias("i")
            .join(orders.alias("o"), join_condition, "left")
            .filter("item.is_new OR head.is_new")
        )

        # When a stored item matches a new order, retract its unmatched row, if any.
        removal_flags = F.when(F.col("item.is_new"), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        order_header = F.when(~F.col(REMOVED), F.col("head"))
        changes = joined.withColumn(REMOVED, F.explode(removal_flags)).withColumn(
            "head", order_header
        )
        return changes.select(
            F.col("item.kafka_partition").alias("item_partition"),
            F.col("item.kafka_offset").alias("item_offset"),
            F.col("head.kafka_partition").alias("order_partition"),
            F.col("head.kafka_offset").alias("order_offset"),
            "item.order_id",
            "item.product_id",
            F.col("head.status").alias("order_status"),
            lag.cast("double").alias("lag_seconds"),
            REMOVED,
        )

    def read(self) -> DataFrame:
        return self._matches.read()
