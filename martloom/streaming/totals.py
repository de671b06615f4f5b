"""Incremental aggregates over records that can be superseded by later updates."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER, TOPIC_BY_RAW_TABLE
from martloom.functions.arithmetic import exact_sum, to_money, zero_if_null
from martloom.models import ads, staging
from martloom.models.graph import Models
from martloom.operators.joins import union_all
from martloom.operators.latest import latest_per_key
from martloom.sinks.tables import KeyedTable
from martloom.streaming.job import StreamJob, week_partitioning, week_partition_filter


class RetractingTotals(StreamJob):
    """Maintains the latest record per key and updates the totals with each batch's delta.

    The totals are written first. If the job fails before writing the records, the replay finds its label
    already committed to the totals and writes only the records.
    """

    record_key: Sequence[str]
    record_order: Sequence[str]
    group_key: Sequence[str]
    # Additive measure columns, from which a superseded record's values are subtracted.
    additive: Sequence[str]

    _records: KeyedTable
    _totals: KeyedTable

    @abstractmethod
    def _affected_records(self, incoming: DataFrame) -> DataFrame:
        """Return the stored records whose contribution ``incoming`` can change."""

    @abstractmethod
    def _contributions(self, records: DataFrame) -> DataFrame:
        """Return the records' contributions to the totals, using the totals' columns."""

    @abstractmethod
    def _add_up(self, contributions: DataFrame) -> DataFrame:
        """Aggregate contributions into one row per group."""

    def merge(self, batch: DataFrame, label: str) -> None:
        incoming = self.keep(latest_per_key(batch, self.record_key, self.record_order))
        if self._records.exists():
            before = self.keep(self._affected_records(incoming))
            after = latest_per_key(
                union_all([before, incoming]), self.record_key, self.record_order
            )
            retractions = self._contributions(before).withColumns(
                {name: -F.col(name) for name in self.additive}
            )
            delta = self.keep(
                self._add_up(union_all([self._contributions(after), retractions]))
            )
            contributions = union_all(
                [delta, self._totals.read(matching=delta.select(*self.group_key))]
            )
        else:
            contributions = self._contributions(incoming)
        self._totals.upsert(self._add_up(contributions), label)
        self._records.upsert(incoming, label)


class DailyRevenue(RetractingTotals):
    """Aggregates completed-order revenue per day and sales channel from raw order rows."""

    name = "daily_revenue"
    record_key = ("order_id",)
    record_order = LOAD_ORDER
    group_key = ("order_date", "channel")
    additive = ("order_count", "revenue")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = KeyedTable(
            spark, f"{folder}/orders", self.record_key, newest_by=self.record_order
        )
        schema = (
            "order_date date, channel string, order_count bigint, revenue decimal(18,2)"
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", self.group_key, schema=schema
        )

    def select(self, stream: DataFrame) -> DataFrame:
        fields = ["order_id", "status", "total_amount", *self.group_key]
        return staging.typed_rows(stream, "raw_ecom_orders", fields).dropna(
            subset="order_id"
        )

    def _affected_records(self, incoming: DataFrame) -> DataFrame:
        return self._records.read(matching=incoming.select(*self.record_key))

    def _contributions(self, records: DataFrame) -> DataFrame:
        completed_orders = records.filter(
            "status = 'completed' AND order_date IS NOT NULL AND NOT deleted"
        )
        return completed_orders.selectExpr(
            *self.group_key, "1 AS order_count", "total_amount AS revenue"
        )

    def _add_up(self, contributions: DataFrame) -> DataFrame:
        grouped = contributions.groupBy(*self.group_key)
        return grouped.agg(
            F.sum("order_count").alias("order_count"),
            to_money(F.sum("revenue")).alias("revenue"),
        )

    def read(self) -> DataFrame:
        return self._totals.read().filter(F.col("order_count") > 0)


class CampaignSpend(RetractingTotals):
    """Aggregates spend and conversion value per ad campaign from topic messages. A newer pull restates its day."""

    name = "campaign_spend"
    record_key = ads.AD_KEY
    record_order = ads.PULL_ORDER
    group_key = ("platform", "campaign_id")
    additive = ("ad_days", "clicks", "cost", "conversion_value")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = KeyedTable(
            spark,
            f"{folder}/ad_days",
            self.record_key,
            newest_by=self.record_order,
            partition_by=week_partitioning("ad_date"),
        )
        schema = (
            "platform string, campaign_id string, ad_days bigint, last_ad_date date, "
            "clicks bigint, cost decimal(18,2), conversion_value double"
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", self.group_key, schema=schema
        )

    def select(self, stream: DataFrame) -> DataFrame:
        raw_df = stream.withColumnsRenamed(
            {"message_value": "record_value", "message_time": "loaded_at"}
        )
        models = Models(
            lambda table: raw_df.filter(
                F.col("kafka_topic") == TOPIC_BY_RAW_TABLE[table]
            )
        )
        valid_reports = models.ad_reports(pull_details=True).dropna(subset=ads.AD_KEY)
        return valid_reports.select(
            *ads.AD_KEY, *ads.PULL_ORDER, "clicks", "cost", "conversion_value"
        )

    def _affected_records(self, incoming: DataFrame) -> DataFrame:
        # All ad sets for a campaign and date are needed to determine whether the date is new.
        return self._records.read(
            week_partition_filter(incoming, "ad_date"),
            incoming.select(*self.group_key, "ad_date"),
        )

    def _contributions(self, records: DataFrame) -> DataFrame:
        by_campaign_day = records.groupBy(
            *self.group_key, F.col("ad_date").alias("last_ad_date")
        )
        return by_campaign_day.agg(F.lit(1).alias("ad_days"), *_spend_sums())

    def _add_up(self, contributions: DataFrame) -> DataFrame:
        by_campaign = contributions.groupBy(*self.group_key)
        date_aggs = F.sum("ad_days").alias("ad_days"), F.max("last_ad_date").alias(
            "last_ad_date"
        )
        return by_campaign.agg(*date_aggs, *_spend_sums())

    def read(self) -> DataFrame:
        return self._totals.read()


def _spend_sums():
    return (
        zero_if_null(F.sum("clicks")).alias("clicks"),
        to_money(F.sum("cost")).alias("cost"),
        zero_if_null(exact_sum("conversion_value")).alias("conversion_value"),
    )
