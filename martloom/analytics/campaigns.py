"""Campaign analytics: ad spend compared with traffic, revenue and historical spend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.folders import materialize
from martloom.functions.arithmetic import (
    MONEY_TYPE,
    exact_sum,
    to_money,
    money_sum,
    zero_if_null,
    safe_divide,
)
from martloom.functions.labels import PAID_CHANNELS, first_matching_label
from martloom.functions.times import truncate_to_day, truncate_to_month
from martloom.models.ads import AD_KEY, deduplicate_pulls
from martloom.operators.joins import lookup_join, union_all
from martloom.operators.subtotals import month_channel_cube

TRAILING_DAYS = 7
# A spike is a day whose cost exceeds SPIKE_FACTOR times the mean of the previous SPIKE_LOOKBACK_DAYS days.
# At least SPIKE_LEAST_DAYS of those days must have spend records.
SPIKE_FACTOR = 3
SPIKE_LOOKBACK_DAYS = 14
SPIKE_LEAST_DAYS = 5


def compare_spend_to_sessions(ads: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compare ad spend with paid traffic by day and campaign name. Aggregating a union avoids an outer join."""
    spend = ads.selectExpr(
        "ad_date AS activity_date",
        "lower(campaign_name) AS campaign",
        "true AS is_ad",
        "cost",
        "clicks",
    )
    paid_traffic = traffic.filter(
        F.col("channel_group").isin(*PAID_CHANNELS)
    ).selectExpr(
        "session_date AS activity_date",
        "lower(campaign) AS campaign",
        "false AS is_ad",
        "sessions",
        "conversions",
    )
    coverage = first_matching_label(
        [("ads_only", F.every("is_ad")), ("both", F.some("is_ad"))], "sessions_only"
    )
    return (
        union_all([spend, paid_traffic])
        .dropna(subset="campaign")
        .groupBy("activity_date", "campaign")
        .agg(
            coverage.alias("coverage"),
            money_sum("cost").alias("cost"),
            F.sum("clicks").alias("clicks"),
            F.sum("sessions").alias("sessions"),
            F.sum("conversions").alias("site_conversions"),
        )
        .withColumn("cost_per_session", safe_divide("cost", "sessions", None))
    )


def compute_monthly_channel_mix(traffic: DataFrame) -> DataFrame:
    """Aggregate traffic by month and channel, with subtotals. Bounce rates are weighted by sessions."""
    volume_cols = ("sessions", "pageviews", "conversions")
    weight = F.when(
        F.col("bounce_rate").isNotNull() & (F.col("sessions") > 0), F.col("sessions")
    )
    monthly = traffic.groupBy(
        truncate_to_month("session_date").alias("session_month"), "channel_group"
    ).agg(
        *(F.sum(name).alias(name) for name in volume_cols),
        F.sum(weight).alias("weight"),
        F.sum(weight * F.col("bounce_rate")).alias("bounces"),
    )
    return month_channel_cube(
        monthly,
        "session_month",
        "channel_group",
        *(zero_if_null(F.sum(name)).alias(name) for name in volume_cols),
        safe_divide(
            zero_if_null(F.sum("conversions")) * 100.0, F.sum("sessions")
        ).alias("conversion_rate"),
        safe_divide(F.sum("bounces"), F.sum("weight"), None).alias(
            "weighted_bounce_rate"
        ),
    )


def compute_acquisition_cost(ads: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the monthly ad cost per first-time buyer and the ratio of revenue to ad spend."""
    month = F.col("activity_month")
    monthly_purchases = (
        purchases.groupBy(
            "buyer", truncate_to_month("order_date").alias("activity_month")
        ).agg(F.sum("total_amount").alias("amount"))
        # Pre-aggregating to one row per buyer and month limits skew in this window.
        .withColumn(
            "is_new",
            F.col("buyer").isNotNull()
            & (month == F.min(month).over(Window.partitionBy("buyer"))),
        )
    )
    spend = ads.select(truncate_to_month("ad_date").alias("activity_month"), "cost")
    by_month = union_all([monthly_purchases, spend]).groupBy(month)
    return by_month.agg(
        to_money(F.sum("cost")).alias("ad_spend"),
        to_money(F.sum("amount")).alias("revenue"),
        F.count_if("is_new").alias("new_buyers"),
    ).withColumns(
        {
            "cost_per_new_buyer": safe_divide("ad_spend", "new_buyers"),
            "revenue_per_spend": safe_divide("revenue", "ad_spend"),
        }
    )


def compute_daily_pacing(ads: DataFrame) -> DataFrame:
    """Compute trailing ROAS, cumulative spend and spend spikes. Windows run over one row per campaign and day."""
    daily = ads.groupBy("platform", "campaign_id", "ad_date").agg(
        to_money(F.sum("cost")).alias("cost"),
        zero_if_null(exact_sum("conversion_value")).alias("value"),
    )
    cumulative_window = Window.partitionBy("platform", "campaign_id").orderBy("day_no")
    trailing_window = cumulative_window.rangeBetween(1 - TRAILING_DAYS, 0)
    baseline_window = cumulative_window.rangeBetween(-SPIKE_LOOKBACK_DAYS, -1)

    def sum_cost(window) -> Column:
        return F.sum("cost").over(window).cast(MONEY_TYPE)

    baseline_days = F.count("*").over(baseline_window)
    is_spike = (baseline_days >= SPIKE_LEAST_DAYS) & (
        F.col("cost") * baseline_days > sum_cost(baseline_window) * SPIKE_FACTOR
    )
    return daily.withColumn("day_no", F.unix_date("ad_date")).select(
        "platform",
        "campaign_id",
        "ad_date",
        "cost",
        sum_cost(trailing_window).alias("cost_7d"),
        safe_divide(
            F.sum("value").over(trailing_window), sum_cost(trailing_window)
        ).alias("roas_7d"),
        sum_cost(cumulative_window).alias("cost_to_date"),
        is_spike.alias("spend_spike"),
    )


def compute_restatements(ad_reports: DataFrame) -> DataFrame:
    """Compare reported cost and conversions with their final values, by platform and report age."""
    required_cols = ["cost", "conversions", "extracted_at"]
    reports = materialize(
        deduplicate_pulls(ad_reports.dropna(subset=required_cols)).select(
            *AD_KEY, *required_cols
        )
    )
    final_values = reports.groupBy(*AD_KEY).agg(
        F.max_by("cost", "extracted_at").alias("final_cost"),
        F.max_by("conversions", "extracted_at").alias("final_conversions"),
    )
    age_days = F.datediff(truncate_to_day("extracted_at"), "ad_date").alias("age_days")
    return (
        lookup_join(reports, final_values, AD_KEY, "inner")
        .groupBy("platform", age_days)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(
                F.expr("cost <> final_cost OR conversions <> final_conversions")
            ).alias("restated"),
            money_sum("cost").alias("reported_cost"),
            money_sum("final_cost").alias("final_cost"),
            exact_sum("conversions").alias("reported_conversions"),
            exact_sum("final_conversions").alias("final_conversions"),
        )
    )
