"""Jobs that fit a model and return its predictions or estimates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martloom.analytics.buyers import build_buyer_profiles
from martloom.learning import ad_conversions, buyer_outlook, media_mix
from martloom.learning.buyer_outlook import HORIZON_DAYS
from martloom.learning.segments import with_segments
from martloom.models.graph import Models
from martloom.run_calendar import Calendar


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the horizon starting at ``cutoff``.

    One row per buyer known at ``cutoff``, with the actual outcome. Features use only earlier purchases, and
    ``holdout`` buyers are excluded from training. By default the horizon ends today, so the outcome is known.
    """
    cutoff = cutoff or Calendar.current().report_day - timedelta(horizon_days)
    purchases_df = Models.over(spark, data_dir).purchases
    return buyer_outlook.predict_churn(
        buyer_outlook.build_buyer_histories(purchases_df, cutoff, horizon_days)
    )


def buyer_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each buyer's revenue over the horizon starting at ``cutoff``.

    Uses the same buyers and ``holdout`` split as ``churn_prediction``, and returns actual and forecast revenue.
    """
    cutoff = cutoff or Calendar.current().report_day - timedelta(horizon_days)
    purchases_df = Models.over(spark, data_dir).purchases
    return buyer_outlook.forecast_revenue(
        buyer_outlook.build_buyer_histories(purchases_df, cutoff, horizon_days)
    )


def customer_behaviour_segments(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None, segments: int = 5
) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and revenue.

    One row per buyer. Segment numbers are k-means cluster labels and do not imply a ranking.
    """
    as_of = as_of or Calendar.current().report_day
    return with_segments(
        build_buyer_profiles(Models.over(spark, data_dir).purchases, as_of), segments
    )


def ad_conversion_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily conversions per ad set to identify over- and underperforming days.

    One row per day and ad set with known clicks and conversions. Days marked ``holdout`` do not leak into
    any prediction.
    """
    return ad_conversions.expected_conversions(Models.over(spark, data_dir).newest_ads)


def media_mix_model(
    spark: SparkSession, data_dir: str, *, draws: int = media_mix.BOOTSTRAP_DRAWS
) -> DataFrame:
    """Estimate the shop revenue attributable to each ad platform, accounting for carry-over and saturation.

    One row per platform with its attributed revenue, an interval from ``draws`` bootstrap fits, and the marginal
    return on spend. A row is only reliable if its ``status`` is ``estimated``.
    """
    models = Models.over(spark, data_dir)
    daily_series = media_mix.build_daily_series(
        models.newest_ads, models.newest_traffic, models.purchases
    )
    return media_mix.estimate_platform_effects(daily_series, draws)
