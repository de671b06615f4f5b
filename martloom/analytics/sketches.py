"""Approximate metrics from mergeable sketches. Each task shuffles one bounded-size sketch per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.times import truncate_to_month
from martloom.operators.subtotals import month_channel_cube

# 2**15 registers give distinct counts a standard error of about 0.6%.
_HLL_REGISTER_BITS = 15
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# A key's count error is at most about 3.5 / 10,000 of its topic's message count.
_MAX_TRACKED_KEYS = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and sales channel. Subtotals merge HLL sketches to avoid double counting."""
    sketches = (
        purchases.dropna(subset="buyer")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "channel")
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg("buyer", _HLL_REGISTER_BITS).alias("buyers"),
        )
    )
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
        "approx_buyers"
    )
    return month_channel_cube(
        sketches,
        "order_month",
        "channel",
        F.sum("purchases").alias("purchases"),
        approx_buyers,
    )


def estimate_order_value_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate order value quantiles per sales channel. Each estimate is an amount observed in that channel."""
    cents = (F.col("total_amount") * 100).cast("bigint")
    channel_stats = purchases.groupBy("channel").agg(
        F.count("*").alias("purchases"),
        F.percentile_approx(cents, list(QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "cents"
        ),
    )
    quantile_exprs = (
        f"CAST(cents[{index}] * 0.01 AS decimal(12,2)) AS {name}"
        for index, name in enumerate(QUANTILES)
    )
    return channel_stats.selectExpr("channel", "purchases", *quantile_exprs)


def find_hot_keys(messages: DataFrame, min_share: float) -> DataFrame:
    """Find keys whose estimated share of their topic's messages is at least ``min_share``, in a single pass."""
    if not 0.002 <= min_share <= 1:
        raise ValueError("The sketch can tell shares from 0.002 to 1.")
    top_keys = F.expr(
        f"approx_top_k(message_key, {math.ceil(2 / min_share)}, {_MAX_TRACKED_KEYS})"
    )
    topic_stats = (
        messages.filter(F.col("message_key") != "")
        .groupBy("kafka_topic")
        .agg(top_keys.alias("keys"), F.count("*").alias("topic_rows"))
    )
    key_counts = topic_stats.select(
        "kafka_topic",
        F.inline("keys").alias("message_key", "approx_messages"),
        "topic_rows",
    )
    return key_counts.filter(
        F.col("approx_messages") >= F.col("topic_rows") * min_share
    )
