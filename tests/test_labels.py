"""Boundary value tests for the business classification rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from martloom.functions import labels


def assert_labels(spark, label_fn, schema: str, expected: dict[tuple, object]) -> None:
    input_df = spark.createDataFrame(list(expected), schema)
    labelled_df = input_df.select("*", label_fn(*map(F.col, input_df.columns)))
    assert {row[:-1]: row[-1] for row in labelled_df.collect()} == expected


def test_value_tiers(spark):
    tiers = {
        "5000": "platinum",
        "4999.99": "gold",
        "1000": "gold",
        "999.99": "silver",
        "250": "silver",
        "249.99": "bronze",
        "0.01": "bronze",
        "0": "prospect",
        "-5": "prospect",
    }
    expected = {(Decimal(revenue),): tier for revenue, tier in tiers.items()} | {
        (None,): "prospect"
    }
    assert_labels(spark, labels.value_tier, "revenue decimal(18,2)", expected)


def test_recency_statuses(spark):
    statuses = {
        -3: "active",
        30: "active",
        31: "cooling",
        90: "cooling",
        91: "at_risk",
        180: "at_risk",
        181: "churned",
    }
    expected = {(days,): status for days, status in statuses.items()} | {
        (None,): "never_purchased"
    }
    assert_labels(spark, labels.engagement_status, "days int", expected)


def test_engagement_levels(spark):
    levels = {
        5: "highly_engaged",
        4: "engaged",
        2: "engaged",
        1: "responsive",
        0: "unresponsive",
        None: "unresponsive",
    }
    expected = {(responses,): level for responses, level in levels.items()}
    assert_labels(spark, labels.engagement_level, "responses bigint", expected)


def test_health_scores(spark):
    expected = {
        (None, None, None, None): 0,
        (2, Decimal("450"), 1, 30): 38,
        (2, Decimal("449.99"), 1, 31): 17,
        (0, Decimal("900000"), 0, None): 30,
        (50, Decimal("900000"), 40, 0): 100,
        (1, Decimal("-750"), 0, 400): -3,
    }
    schema = "orders bigint, revenue decimal(18,2), responses bigint, days int"
    assert_labels(spark, labels.health_score, schema, expected)


def test_performance_tiers_use_unrounded_roas(spark):
    expected = {
        (500.0, Decimal("100")): "excellent",
        (499.99, Decimal("100")): "good",
        (0.3, Decimal("0.10")): "good",
        (100.0, Decimal("100")): "break_even",
        (99.99, Decimal("100")): "underperforming",
        (10.0, Decimal("0")): "underperforming",
        (-50.0, Decimal("-1")): "underperforming",
        (None, Decimal("5")): "underperforming",
    }
    assert_labels(
        spark, labels.performance_tier, "value double, spend decimal(18,2)", expected
    )


def test_channel_group_uses_first_matching_rule(spark):
    expected = {
        ("facebook", "cpc"): "paid_search",
        (None, "ppc"): "paid_search",
        ("instagram", "email"): "paid_social",
        ("linkedin", None): "paid_social",
        ("blog", "paid_social"): "paid_social",
        ("(direct)", "email"): "email",
        ("google", "organic"): "organic_search",
        ("blog", "social"): "organic_social",
        ("blog", "referral"): "referral",
        ("(direct)", None): "direct",
        ("Facebook", "CPC"): "other",
        (None, None): "other",
    }
    assert_labels(spark, labels.channel_group, "source string, medium string", expected)
