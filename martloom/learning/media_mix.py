"""Media mix model that attributes revenue to each ad platform's spend.

Daily revenue is modelled as a baseline plus one term per platform. The baseline covers trend, day of week,
seasonality and unpaid traffic. Each platform's spend has geometric carryover (adstock) and diminishing
returns (saturation), as in Jin et al., "Bayesian Methods for Media Mix Modeling with Carryover and Shape
Effects" (2017). The data is observational, so the estimates guide budgets but do not replace an experiment.

The feeds are aggregated to one row per day. The model is fitted to the full series and, in parallel, to weekly
block bootstrap samples that quantify the uncertainty of the estimates.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.arithmetic import safe_divide
from martloom.functions.labels import PAID_CHANNELS, first_matching_label
from martloom.learning import spend_response
from martloom.models.staging import PLATFORMS
from martloom.operators.joins import union_all

# Pickle the fitting module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(spend_response)

BOOTSTRAP_DRAWS = 100


def build_daily_series(
    ads_df: DataFrame, traffic_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Return one row per day with ``revenue``, ``unpaid_sessions`` and a spend column named after each platform."""
    spend_cols = [
        F.when(F.col("platform") == platform, F.col("cost")).alias(platform)
        for platform in PLATFORMS
    ]
    unpaid_df = traffic_df.where(~F.col("channel_group").isin(*PAID_CHANNELS))
    facts_df = union_all(
        [
            ads_df.select(F.col("ad_date").alias("day"), *spend_cols),
            unpaid_df.selectExpr("session_date AS day", "sessions AS unpaid_sessions"),
            purchases_df.selectExpr("order_date AS day", "total_amount AS revenue"),
        ]
    )
    return facts_df.groupBy("day").agg(
        *(F.sum(name).cast("double").alias(name) for name in facts_df.columns[1:])
    )


def estimate_platform_effects(
    daily_df: DataFrame, draws: int = BOOTSTRAP_DRAWS
) -> DataFrame:
    """Return one row per platform with its response curve parameters, attributed revenue and ``status``.

    ``attributed_low`` and ``attributed_high`` bound the 90% bootstrap interval. ``marginal_return`` is the revenue
    per additional unit of spend, which budgets should equalise across platforms. ``holdout_error`` is the RMSE on
    out-of-bag weeks, and ``baseline_holdout_error`` is the same metric without any ad terms.

    The status is ``estimated`` if the holdout error is below the baseline's and the interval excludes 0. Otherwise
    it is ``no_evidence``, where the attribution may reflect overfitting across many candidate curves, or
    ``too_few_days``, where no revenue is attributed.
    """
    replicated_df = daily_df.withColumn("day", F.unix_date("day")).withColumn(
        "draw", F.explode(F.lit(list(range(draws + 1))))
    )
    partitioned_df = replicated_df.repartition(
        min(draws + 1, daily_df.sparkSession.sparkContext.defaultParallelism), "draw"
    )
    fits_df = partitioned_df.groupBy("draw").applyInPandas(
        lambda pdf: spend_response.fit(pdf, PLATFORMS), spend_response.FIT_SCHEMA
    )

    def get_full_sample_value(column: str) -> Column:
        return F.min_by(column, "draw")

    def compute_holdout_rmse(column: str) -> Column:
        return F.sqrt(safe_divide(F.sum(column), F.sum("held_out_days"), None))

    attributed_revenue = get_full_sample_value("attributed_revenue")
    spend = get_full_sample_value("spend")
    effects_df = fits_df.groupBy("platform").agg(
        *(
            get_full_sample_value(name).alias(name)
            for name in ("days", "spend", "carry_over", "half_saturation_spend")
        ),
        attributed_revenue.alias("attributed_revenue"),
        F.percentile("attributed_revenue", 0.05).alias("attributed_low"),
        F.percentile("attributed_revenue", 0.95).alias("attributed_high"),
        safe_divide(attributed_revenue, get_full_sample_value("revenue"), None).alias(
            "revenue_share"
        ),
        safe_divide(attributed_revenue, spend, None).alias("return_on_spend"),
        safe_divide(get_full_sample_value("revenue_slope"), spend, None).alias(
            "marginal_return"
        ),
        compute_holdout_rmse("squared_error").alias("holdout_error"),
        compute_holdout_rmse("baseline_squared_error").alias("baseline_holdout_error"),
    )
    status_rules = [
        ("too_few_days", F.col("days") < spend_response.MIN_DAYS),
        (
            "estimated",
            F.expr("holdout_error < baseline_holdout_error AND attributed_low > 0"),
        ),
    ]
    return effects_df.withColumn(
        "status", first_matching_label(status_rules, "no_evidence")
    )
