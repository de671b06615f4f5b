"""Path attribution: customer journeys up to the first purchase, as a Markov chain over campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.analytics.touches import TOUCH_ORDER, filter_touches
from martloom.folders import materialize
from martloom.functions.arithmetic import safe_divide
from martloom.functions.times import truncate_to_day
from martloom.operators.joins import lookup_join
from martloom.operators.markov import absorption_probabilities
from martloom.operators.ordered import (
    lead_value,
    with_window_columns,
    row_number_in_group,
)


def count_journey_transitions(responses: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count campaign transitions from ``state`` to ``next_state``, which is null at the end of a journey.

    ``wins`` counts the transitions that end in a first purchase, and ``entries`` those that begin a journey.
    """
    first_purchases = purchases.groupBy("customer_id").agg(
        F.min("order_date").alias("won_on")
    )
    touches = lookup_join(
        filter_touches(responses).distinct(), first_purchases, ["customer_id"]
    )
    journey_touches = touches.filter(
        F.col("won_on").isNull() | (truncate_to_day("responded_at") <= F.col("won_on"))
    )
    transitions = with_window_columns(
        journey_touches,
        ["customer_id"],
        TOUCH_ORDER,
        place=row_number_in_group(),
        next_state=lead_value("campaign_id"),
    )
    return materialize(
        transitions.groupBy(F.col("campaign_id").alias("state"), "next_state").agg(
            F.count("*").alias("steps"),
            F.count_if(F.expr("next_state IS NULL AND won_on IS NOT NULL")).alias(
                "wins"
            ),
            F.count_if(F.col("place") == 1).alias("entries"),
        )
    )


def _aggregate_by_campaign(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("state").agg(
        F.sum("steps").alias("touches"), F.sum("entries").alias("entries")
    )


def compute_conversion_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the probability that a journey reaching each campaign ends in a first purchase."""
    campaigns = _aggregate_by_campaign(transitions).join(
        absorption_probabilities(transitions), "state"
    )
    return campaigns.selectExpr(
        "state AS campaign_id", "touches", "entries", "chances[0] AS win_probability"
    )


def compute_removal_effects(transitions: DataFrame, top_n: int) -> DataFrame:
    """For the ``top_n`` campaigns by touches, compute the share of first purchases lost if journeys ended there."""
    campaigns = _aggregate_by_campaign(transitions)
    top_campaigns = (
        campaigns.orderBy(F.desc("touches"), "state")
        .select("state", "touches")
        .take(top_n)
    )
    # The first scenario is the baseline, with no campaign removed. All scenarios are solved together.
    scenarios = [(None, None), *top_campaigns]
    probabilities = campaigns.join(
        absorption_probabilities(transitions, [campaign for campaign, _ in scenarios]),
        "state",
    )
    outcomes = [
        F.struct(
            F.lit(campaign).cast("string").alias("campaign_id"),
            F.lit(touch_count).cast("bigint").alias("touches"),
            safe_divide(
                F.sum(F.col("entries") * F.col("chances")[index]), F.sum("entries")
            ).alias("chance"),
        )
        for index, (campaign, touch_count) in enumerate(scenarios)
    ]
    overall = probabilities.agg(F.array(*outcomes).alias("outcomes"))
    removals = overall.select(
        F.expr("outcomes[0].chance AS base_probability"), F.inline("outcomes")
    )
    return removals.dropna(subset="campaign_id").select(
        "campaign_id",
        "touches",
        "base_probability",
        F.col("chance").alias("probability_without"),
        (1 - safe_divide("chance", "base_probability", 1.0)).alias("removal_effect"),
    )
