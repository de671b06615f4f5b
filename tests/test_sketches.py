"""Tests that sketch estimates match the exact values within their stated error bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martloom.analytics import sketches
from martloom.plans import reports
from tests.support import rows, run_reference_sql, stored_rows


@pytest.fixture(scope="module")
def purchases(sample_dir) -> pd.DataFrame:
    return run_reference_sql("purchase_rows", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def many_purchases(spark):
    """Return enough distinct buyers and amounts (0.00 to 2,999.99) to force the sketches into estimation mode."""
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        "string(id % 100000) AS buyer",
        "add_months(DATE '2024-01-15', int(id DIV 100000)) AS order_date",
        "CAST(NULL AS string) AS channel",
        "CAST(id * 7919 % 300000 / 100 AS decimal(12,2)) AS total_amount",
    )


def test_approx_distinct_buyers_are_within_tolerance_on_sample_data(
    spark, sample_dir, purchases
):
    buyer_purchases = purchases.dropna(subset="buyer")
    buyer_purchases = buyer_purchases.assign(
        month=[day.replace(day=1) for day in buyer_purchases.order_date]
    )
    estimates = rows(reports.approx_distinct_buyers(spark, sample_dir))
    assert sum(count for *_, count, _ in estimates) == 4 * len(buyer_purchases)
    for grain, month, channel, count, approx_buyers in estimates:
        group = (
            buyer_purchases[buyer_purchases.month == month]
            if "month" in grain
            else buyer_purchases
        )
        group = group[group.channel.isin([channel])] if "channel" in grain else group
        assert count == len(group)
        assert approx_buyers == pytest.approx(group.buyer.nunique(), rel=0.03)


def test_buyer_active_in_multiple_months_counts_once_in_total(many_purchases):
    for grain, count, approx_buyers in rows(
        sketches.estimate_distinct_buyers(many_purchases),
        "grain",
        "purchases",
        "approx_buyers",
    ):
        assert count == (100_000 if "month" in grain else 300_000)
        assert approx_buyers == pytest.approx(100_000, rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, sample_dir, purchases
):
    for channel, count, *estimates in rows(
        reports.approx_order_value_quantiles(spark, sample_dir)
    ):
        amounts = purchases.total_amount[purchases.channel.isin([channel])]
        assert count == len(amounts)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            assert estimate in set(amounts)
            assert (
                (amounts < estimate).sum() - 1
                <= quantile * count
                <= (amounts <= estimate).sum() + 1
            )


def test_approx_quantiles_are_within_tolerance_on_large_input(many_purchases):
    ((_, _, *estimates),) = rows(
        sketches.estimate_order_value_quantiles(many_purchases)
    )
    assert [float(amount) / 3000 for amount in estimates] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.001
    )


def test_hot_keys_match_exact_counts_on_sample_data(spark, sample_dir):
    messages = pd.DataFrame(
        row for row in stored_rows(sample_dir, "topic_messages") if row["message_key"]
    )
    counts = messages.value_counts(["kafka_topic", "message_key"]).reset_index()
    counts["topic_rows"] = counts.groupby("kafka_topic")["count"].transform("sum")
    hot_keys = counts[counts["count"] >= 0.025 * counts.topic_rows]
    assert rows(reports.approx_hot_message_keys(spark, sample_dir)) == sorted(
        hot_keys.itertuples(index=False, name=None)
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = F.expr(
        "CASE WHEN id % 100 < 3 THEN 'hot' WHEN id % 100 = 3 THEN 'warm' ELSE string(id) END"
    )
    messages_df = spark.range(0, 200_000, numPartitions=4).withColumns(
        {"kafka_topic": F.lit("t"), "message_key": key_expr}
    )
    assert rows(sketches.find_hot_keys(messages_df, 0.025)) == [
        ("t", "hot", pytest.approx(6000, abs=200), 200_000)
    ]
