"""Dependency graph of the models and their raw source tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds import AD_TABLES, LOAD_ORDER, PRIMARY_KEYS
from martloom.folders import materialize
from martloom.models import ads, customers, history, purchases, staging, traffic
from martloom.operators.joins import union_all
from martloom.sources.tables import read_table

STAGING_VIEWS: dict[str, Callable[["Models"], DataFrame]] = {
    "stg_crm_customers": lambda models: models.customers(),
    "stg_ecom_orders": lambda models: models.orders(),
    "stg_ecom_order_items": lambda models: models.order_items,
    "stg_ga_sessions": lambda models: models.traffic_reports(),
    "stg_google_ads": lambda models: staging.google_reports(
        models.raw("raw_google_ads")
    ),
    "stg_fb_ads": lambda models: staging.facebook_reports(models.raw("raw_fb_ads")),
}


@dataclass(frozen=True)
class Models:
    """Models built from one set of raw tables, exposed as lazy DataFrames.

    By default the feeds are used as is. ``drop_deleted`` filters out deleted source rows and
    rows with a null key, ``normalize_email`` groups order emails case-insensitively, and
    ``newest_pulls_only`` deduplicates overlapping pulls so each day is counted once. ``change_order`` is the
    ordering used to select the latest change for each source row.
    """

    raw: Callable[[str], DataFrame]
    drop_deleted: bool = False
    normalize_email: bool = False
    newest_pulls_only: bool = False
    change_order: staging.ChangeOrder = LOAD_ORDER

    def __post_init__(self):
        # List each raw table's files once so all models see the same rows while new data is landing.
        object.__setattr__(self, "raw", cache(self.raw))

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, **options: bool) -> "Models":
        return cls(partial(read_table, spark, data_dir), **options)

    def parsed_once(self, raw_table: str, fields: Sequence[str]) -> "Models":
        """Return a copy with the given ``fields`` of a raw table materialized, to avoid parsing them repeatedly."""
        return self.with_table(
            raw_table, materialize(self.typed_rows(raw_table, fields))
        )

    def with_table(self, raw_table: str, df: DataFrame) -> "Models":
        """Return a copy with one raw table replaced by ``df``, which may contain raw or typed rows."""
        return replace(
            self, raw=lambda name: df if name == raw_table else self.raw(name)
        )

    def create_view(self, name: str) -> DataFrame:
        """Register one of the ``STAGING_VIEWS`` as a temporary view and return its DataFrame."""
        view = STAGING_VIEWS[name](self)
        view.createOrReplaceTempView(name)
        return view

    def typed_rows(self, raw_table: str, fields: Sequence[str] = ()) -> DataFrame:
        return staging.typed_rows(self.raw(raw_table), raw_table, fields)

    def current_rows(self, raw_table: str, fields: Sequence[str] = ()) -> DataFrame:
        changes = self.typed_rows(raw_table, fields)
        return staging.get_current_state(
            changes, PRIMARY_KEYS[raw_table], self.drop_deleted, self.change_order
        )

    def customers(self, fields: Sequence[str] = ()) -> DataFrame:
        return self.current_rows("raw_crm_customers", fields)

    def orders(self, fields: Sequence[str] = ()) -> DataFrame:
        return self.current_rows("raw_ecom_orders", fields)

    @cached_property
    def order_items(self) -> DataFrame:
        return staging.with_line_totals(self.current_rows("raw_ecom_order_items"))

    @cached_property
    def order_contents(self) -> DataFrame:
        """Order lines without their amount columns."""
        return self.current_rows("raw_ecom_order_items", customers.LINE_FIELDS)

    @cached_property
    def raw_ads(self) -> DataFrame:
        """Load metadata for every row in the two raw ad tables."""
        return union_all(self.raw(name).select(*LOAD_ORDER) for name in AD_TABLES)

    @cached_property
    def responses(self) -> DataFrame:
        return staging.campaign_responses(self.raw("raw_crm_campaign_responses"))

    @cached_property
    def customer_changes(self) -> DataFrame:
        return history.get_timestamped_changes(self.raw("raw_crm_customers"))

    def traffic_reports(self, pull_details: bool = False) -> DataFrame:
        return staging.traffic_reports(
            self.raw("raw_ga_sessions"), pull_details=pull_details
        )

    def ad_reports(self, pull_details: bool = False) -> DataFrame:
        return ads.ad_reports(
            staging.google_reports(
                self.raw("raw_google_ads"), pull_details=pull_details
            ),
            staging.facebook_reports(self.raw("raw_fb_ads"), pull_details=pull_details),
        )

    @cached_property
    def newest_ads(self) -> DataFrame:
        return ads.get_latest_pulls(self.ad_reports(pull_details=True))

    @cached_property
    def newest_traffic(self) -> DataFrame:
        return traffic.get_latest_attribution(self.traffic_reports(pull_details=True))

    @property
    def counted_ads(self) -> DataFrame:
        """Ad records used as input to the fact table aggregations."""
        return self.newest_ads if self.newest_pulls_only else self.ad_reports()

    @cached_property
    def daily_ads(self) -> DataFrame:
        return ads.daily_performance(self.counted_ads)

    @cached_property
    def campaign_roi(self) -> DataFrame:
        return ads.campaign_roi(self.counted_ads)

    @cached_property
    def attribution(self) -> DataFrame:
        reports = self.traffic_reports(pull_details=self.newest_pulls_only)
        return traffic.marketing_attribution(
            traffic.newest_pulls(reports) if self.newest_pulls_only else reports
        )

    @cached_property
    def purchases(self) -> DataFrame:
        return purchases.purchases(self.orders(purchases.ORDER_FIELDS))

    @cached_property
    def customer_purchases(self) -> DataFrame:
        return purchases.with_customer_id(
            self.purchases, self.customers(purchases.CUSTOMER_FIELDS)
        )

    @cached_property
    def engagement(self) -> DataFrame:
        return customers.campaign_engagement(self.responses)

    @cached_property
    def order_summary(self) -> DataFrame:
        orders = self.orders(customers.ORDER_FIELDS)
        return customers.order_summary(
            orders, self.order_contents, normalize_email=self.normalize_email
        )

    def customer_scores(self, as_of: date) -> DataFrame:
        """Compute scores for the customer dimension without reading profile fields or order lines."""
        summary = customers.order_summary(
            self.orders(customers.ORDER_FIELDS), normalize_email=self.normalize_email
        )
        return customers.score_customers(
            self.customers(purchases.CUSTOMER_FIELDS), summary, self.engagement, as_of
        )

    def customer_360(self, as_of: date) -> DataFrame:
        scored_customers = customers.score_customers(
            self.customers(), self.order_summary, self.engagement, as_of
        )
        return customers.customer_360(scored_customers, as_of)
