"""Jobs that build the ad and web-traffic fact tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.folders import resolve_output_folder
from martloom.models import ads
from martloom.models.graph import Models
from martloom.models.incremental import AppendOnlyAdFact, RestatedAdFact
from martloom.models.staging import filter_loaded_before
from martloom.run_calendar import Calendar
from martloom.sinks.tables import rebuild, time_label


def unified_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of both ad platforms under a common schema and add five efficiency ratios.

    One row per raw row. Ratios use decimal rounding semantics and are 0 where the denominator is not positive.
    """
    return ads.unified_performance(Models.over(spark, data_dir).ad_reports())


def fct_ad_performance_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    newest_pulls_only: bool = False,
) -> DataFrame:
    """Fully refresh the daily ad fact table, including records that incremental loads skipped.

    One row per day, platform, campaign and ad set, grouped by both id and name. Overlapping extracts are summed
    unless ``newest_pulls_only`` is set. Ratios are computed after aggregation.
    """
    fact_table = AppendOnlyAdFact(
        spark, f"{resolve_output_folder(spark, output_dir)}/fct_ad_performance_daily"
    )
    fact_table.rebuild(
        Models.over(spark, data_dir, newest_pulls_only=newest_pulls_only).counted_ads
    )
    return fact_table.read()


def fct_ad_performance_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earlier_loads: Sequence[datetime] | None = None,
) -> DataFrame:
    """Append the days after the latest stored date to the daily ad fact table.

    ``earlier_loads`` are processed first, each using only the raw rows loaded as of its timestamp.
    """
    earlier_loads = (
        Calendar.current().earlier_ad_loads if earlier_loads is None else earlier_loads
    )
    models = Models.over(spark, data_dir)
    fact_table = AppendOnlyAdFact(
        spark, f"{resolve_output_folder(spark, output_dir)}/fct_ad_performance_daily"
    )
    fact_table.catch_up(models.ad_reports(), models.raw_ads, earlier_loads)
    return fact_table.read()


def fct_campaign_roi(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    newest_pulls_only: bool = False,
) -> DataFrame:
    """Rebuild return on ad spend and the performance tier per campaign name and platform.

    Campaigns that share a name are merged. Tiers use unrounded ROAS, with a minimum of 5 for excellent, 3 for good
    and 1 for break_even.
    """
    roi_df = Models.over(
        spark, data_dir, newest_pulls_only=newest_pulls_only
    ).campaign_roi
    return rebuild(
        roi_df, f"{resolve_output_folder(spark, output_dir)}/fct_campaign_roi"
    )


def fct_marketing_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    newest_pulls_only: bool = False,
) -> DataFrame:
    """Rebuild daily traffic and conversions per source, medium and campaign, with their marketing channel.

    The first matching rule in :data:`martloom.functions.labels.CHANNEL_RULES` determines the channel. Conversions
    are the site's goal completions, and averages are unweighted.
    """
    attribution_df = Models.over(
        spark, data_dir, newest_pulls_only=newest_pulls_only
    ).attribution
    return rebuild(
        attribution_df,
        f"{resolve_output_folder(spark, output_dir)}/fct_marketing_attribution",
    )


def ad_performance_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ad metrics, deduplicated to the latest extract per day and ad set.

    Extracts are ordered by extraction time rather than load time, so a late-arriving older one is never selected.
    """
    return ads.get_latest_pulls_with_counts(
        Models.over(spark, data_dir).ad_reports(pull_details=True)
    )


def attribution_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily channel traffic, deduplicated to the latest extract per day, source, medium and campaign.

    Records without a date are excluded. A null source, medium or campaign is treated as a distinct key value.
    """
    return Models.over(spark, data_dir).newest_traffic


def ad_performance_lookback_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookback_days: int = 8,
    earlier_loads: Sequence[datetime] | None = None,
) -> DataFrame:
    """Upsert the latest extracts in the lookback window into a stored table, so restated metrics replace old ones.

    ``earlier_loads`` are processed first, each using only the raw rows loaded as of its timestamp.
    """
    earlier_loads = (
        Calendar.current().earlier_ad_loads if earlier_loads is None else earlier_loads
    )
    models = Models.over(spark, data_dir)
    reports_df = models.ad_reports(pull_details=True)
    raw_df = models.raw_ads
    fact_table = RestatedAdFact(
        spark, f"{resolve_output_folder(spark, output_dir)}/ad_performance_restated"
    )
    for run_time in sorted(earlier_loads):
        fact_table.load(
            filter_loaded_before(reports_df, run_time),
            filter_loaded_before(raw_df, run_time),
            lookback_days,
            time_label(run_time),
        )
    fact_table.load(reports_df, raw_df, lookback_days)
    return fact_table.read()
