"""Sums and rounded ratios of doubles match decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from martloom.functions.arithmetic import exact_difference, exact_sum, rounded_ratio


def test_ratios_round_half_away_from_zero(spark):
    rng = random.Random(1)
    divisors = [Decimal(rng.randint(1, 10**5)) / 10 for _ in range(2000)]
    tie_cases = [
        (divisor * (Decimal(rng.randint(-9999, 9999)) + Decimal("0.5")) / 100, divisor)
        for divisor in divisors
    ]
    random_cases = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, divisor) for divisor in divisors
    ]
    cases = [
        (
            float(numerator),
            float(divisor),
            float((numerator / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for numerator, divisor in tie_cases + random_cases
    ]
    df = spark.createDataFrame(
        cases, "numerator double, divisor double, expected double"
    )
    assert (
        df.filter(rounded_ratio("numerator", "divisor") != df.expected).collect() == []
    )


def test_ratio_is_zero_without_positive_divisor_and_otherwise_propagates_null(spark):
    df = spark.createDataFrame(
        [(5, 0), (5, -1), (5, None), (None, 0), (None, 2)], "numerator int, divisor int"
    )
    assert [
        row[0] for row in df.select(rounded_ratio("numerator", "divisor")).collect()
    ] == [0, 0, 0, 0, None]


def test_exact_sum_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    amounts = [Decimal(rng.randint(-(10**7), 10**7)) / 100 for _ in range(3000)]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts], "amount double"
    )
    totals = {
        df.repartition(num_partitions).agg(exact_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {float(sum(amounts))}


def test_exact_difference_avoids_floating_point_error(spark):
    assert (
        spark.sql("SELECT 1000.10d AS a, 1000.05d AS b")
        .select(exact_difference("a", "b"))
        .first()[0]
        == 0.05
    )


def test_exact_sum_handles_large_values_without_overflow(spark):
    df = spark.createDataFrame([(1e303,), (1.5,), (None,)], "value double")
    assert df.agg(exact_sum("value")).first()[0] == 1e303
