"""Predict an ad set's conversions from its clicks.

A hierarchical gamma-Poisson model estimates conversion rates from the global level down to each ad set.
Each level's observed rate is shrunk toward its parent's rate, with stronger shrinkage where data is sparse.
Fitting takes one aggregation per level and scales to any number of campaigns. Unseen campaigns fall back to
their platform's rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.folders import materialize
from martloom.functions.arithmetic import zero_if_null
from martloom.models.ads import AD_KEY
from martloom.operators.joins import lookup_join

_HIERARCHY_LEVELS = (
    ["platform"],
    ["platform", "campaign_id"],
    ["platform", "campaign_id", "ad_set_id"],
)
# Prior strength: the weight of the parent level's rate, in expected conversions.
_PRIOR_CONVERSIONS = 4.0


def expected_conversions(ads_df: DataFrame) -> DataFrame:
    """Predict daily conversions for each ad set. Every fourth day of the month is held out from training."""
    daily_df = materialize(
        ads_df.filter("clicks >= 0 AND conversions >= 0").select(
            *AD_KEY,
            "clicks",
            "conversions",
            (F.dayofmonth("ad_date") % 4 == 0).alias("holdout")
        )
    )
    train_aggs = [
        zero_if_null(F.sum(F.when(~F.col("holdout"), F.col(name)))).alias(name)
        for name in ("clicks", "conversions")
    ]
    ad_sets_df = materialize(daily_df.groupBy(*_HIERARCHY_LEVELS[-1]).agg(*train_aggs))

    global_rate = (
        ad_sets_df.agg(F.try_divide(F.sum("conversions"), F.sum("clicks"))).first()[0]
        or 0.0
    )
    rates_df = ad_sets_df.select(
        *_HIERARCHY_LEVELS[-1], F.lit(global_rate).alias("rate")
    )
    for level_keys in _HIERARCHY_LEVELS:
        totals_df = ad_sets_df.groupBy(*level_keys).agg(
            *(F.sum(name).alias(name) for name in ("clicks", "conversions"))
        )
        multiplier = (F.col("conversions") + _PRIOR_CONVERSIONS) / (
            F.col("rate") * F.col("clicks") + _PRIOR_CONVERSIONS
        )
        rates_df = lookup_join(rates_df, totals_df, level_keys).select(
            *_HIERARCHY_LEVELS[-1], (F.col("rate") * multiplier).alias("rate")
        )
    prediction = (F.col("clicks") * F.col("rate")).alias("expected_conversions")
    return lookup_join(daily_df, rates_df, _HIERARCHY_LEVELS[-1]).select(
        *daily_df.columns, prediction
    )
