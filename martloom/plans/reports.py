"""Dashboard metrics and approximate aggregations."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.analytics import dashboard, sketches
from martloom.feeds import MODELLED_CHANGE_TABLES
from martloom.models.graph import Models
from martloom.run_calendar import Calendar
from martloom.sources.tables import read_table, read_tables


def value_tier_report(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return the size and mean health score of each value tier.

    One row for each of the five tiers. Sizes are row counts from the customer dimension.
    """
    as_of = as_of or Calendar.current().report_day
    return dashboard.summarize_value_tiers(
        Models.over(spark, data_dir).customer_scores(as_of)
    )


def dashboard_headline(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return one row of KPIs: customer records, change events per hour, month-to-date ad spend and blended ROAS.

    The change rate is averaged over the 24 hours before ``as_of``. Spend and ROAS cover the first of that
    month through the ``as_of`` date, inclusive.
    """
    as_of = as_of or Calendar.current().report_time
    models = Models.over(spark, data_dir)
    change_tables = read_tables(spark, data_dir, MODELLED_CHANGE_TABLES).values()
    return dashboard.compute_headline_kpis(
        models.customer_scores(as_of.date()), change_tables, models.ad_reports(), as_of
    )


def top_campaigns_by_roas(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the campaigns with the highest return on ad spend (ROAS).

    Campaigns are ranked by the rounded ROAS in ``fct_campaign_roi``, then by name, with no minimum spend.
    """
    return dashboard.get_top_campaigns(Models.over(spark, data_dir).campaign_roi, count)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and sales channel, with subtotals.

    Distinct counts are not additive across months or channels, so each level has its own row, labelled by ``grain``.
    Purchase counts are exact.
    """
    return sketches.estimate_distinct_buyers(Models.over(spark, data_dir).purchases)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per sales channel.

    One row per channel with its 50th, 90th and 99th percentiles, since a few large orders skew the mean.
    """
    return sketches.estimate_order_value_quantiles(
        Models.over(spark, data_dir).purchases
    )


def approx_hot_message_keys(
    spark: SparkSession, data_dir: str, *, least_share: float = 0.025
) -> DataFrame:
    """Find each topic's hot keys, such as a stock counter or a source row stuck in a sync loop.

    One row per message key that accounts for approximately ``least_share`` or more of its topic's keyed messages.
    """
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "topic_messages"), least_share
    )
