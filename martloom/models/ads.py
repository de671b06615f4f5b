"""Google and Facebook ad performance models at record, daily and campaign grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds import LOAD_ORDER
from martloom.functions.arithmetic import (
    exact_difference,
    exact_sum,
    money_sum,
    rounded_ratio,
)
from martloom.functions.labels import performance_tier
from martloom.operators.joins import union_all
from martloom.operators.latest import latest_per_key

AD_KEY = ("ad_date", "platform", "campaign_id", "ad_set_id")
AD_NAMES = ("campaign_name", "ad_set_name")
AD_MEASURES = (
    "impressions",
    "clicks",
    "cost",
    "conversions",
    "conversion_value",
    "reach",
)
# Among records with the same AD_KEY, the one that sorts last by these columns is the latest pull.
PULL_ORDER = ("extracted_at", *LOAD_ORDER)

_AD_SET_COLUMNS = ("campaign_id", "campaign_name", "ad_set_id", "ad_set_name")


def ad_reports(google: DataFrame, facebook: DataFrame) -> DataFrame:
    """Union staged Google and Facebook records into a common schema. Google ad groups map to ad sets."""
    return union_all(
        [
            google.withColumnsRenamed(
                {"ad_group_id": "ad_set_id", "ad_group_name": "ad_set_name"}
            ),
            facebook.withColumnsRenamed(
                {"adset_id": "ad_set_id", "adset_name": "ad_set_name"}
            ),
        ]
    )


def with_efficiency_ratios(ads: DataFrame) -> DataFrame:
    """Add click-through rate, cost per click, per thousand impressions and per conversion, and return on ad spend."""
    return ads.withColumns(
        {
            "ctr": rounded_ratio("clicks", "impressions", times=100, places=4),
            "cpc": rounded_ratio("cost", "clicks"),
            "cpm": rounded_ratio("cost", "impressions", times=1000),
            "cpa": rounded_ratio("cost", "conversions"),
            "roas": rounded_ratio("conversion_value", "cost"),
        }
    )


def unified_performance(reports: DataFrame) -> DataFrame:
    return with_efficiency_ratios(
        reports.select(
            "ad_date", *_AD_SET_COLUMNS, *AD_MEASURES, "frequency", "platform"
        )
    )


def daily_performance(reports: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Build the daily ad fact table. The grain includes names, so a campaign renamed between pulls yields two rows."""
    totals = reports.groupBy("ad_date", "platform", *_AD_SET_COLUMNS).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        money_sum("cost").alias("cost"),
        exact_sum("conversions").alias("conversions"),
        exact_sum("conversion_value").alias("conversion_value"),
        F.sum("reach").alias("reach"),
        *extra_aggregates,
    )
    return with_efficiency_ratios(totals)


def campaign_roi(ads: DataFrame) -> DataFrame:
    """Compute ROI and performance tier by campaign name and platform.

    The measures are additive, so the daily fact table and its source records give the same result.
    """
    first_day = F.min("ad_date")
    last_day = F.max("ad_date")
    campaigns = ads.groupBy("campaign_name", "platform").agg(
        first_day.alias("campaign_start"),
        last_day.alias("campaign_end"),
        (F.datediff(last_day, first_day) + 1).alias("campaign_days"),
        money_sum("cost").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        exact_sum("conversions").alias("total_conversions"),
        exact_sum("conversion_value").alias("total_conversion_value"),
    )
    spend = F.col("total_spend")
    conversion_value = F.col("total_conversion_value")
    return campaigns.withColumns(
        {
            "roi_pct": rounded_ratio(
                exact_difference(conversion_value, spend), spend, times=100
            ),
            "roas": rounded_ratio(conversion_value, spend),
            "cost_per_acquisition": rounded_ratio(spend, "total_conversions"),
            "cost_per_click": rounded_ratio(spend, "total_clicks"),
            "daily_spend": rounded_ratio(spend, "campaign_days", otherwise=None),
            "performance_tier": performance_tier(conversion_value, spend),
        }
    )


def get_latest_pulls(reports: DataFrame) -> DataFrame:
    """Return the latest record per day and ad set. Pulls overlap, so summing all of them would double-count days."""
    latest = latest_per_key(reports.dropna(subset=AD_KEY), AD_KEY, PULL_ORDER)
    return latest.select(*AD_KEY, *AD_NAMES, *AD_MEASURES, *PULL_ORDER)


def deduplicate_pulls(reports: DataFrame) -> DataFrame:
    """Keep one record per day, ad set and pull, dropping duplicates from repeated loads."""
    return latest_per_key(
        reports.dropna(subset=AD_KEY), [*AD_KEY, "extracted_at"], LOAD_ORDER
    )


def get_latest_pulls_with_counts(reports: DataFrame) -> DataFrame:
    """Return the latest records, as in :func:`get_latest_pulls`, with the number of ``pulls`` per key."""
    # Order by a struct so a record with a null extracted_at is still selected when it is the only one.
    latest = F.max_by(
        F.struct(*AD_NAMES, *AD_MEASURES, "extracted_at"), F.struct("extracted_at")
    )
    by_key = deduplicate_pulls(reports).groupBy(*AD_KEY)
    aggregated = by_key.agg(
        latest.alias("newest"), F.count("extracted_at").alias("pulls")
    )
    return aggregated.select(*AD_KEY, "newest.*", "pulls")
