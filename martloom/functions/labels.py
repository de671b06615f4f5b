"""Business classification rules for customer tiers and scores, campaign tiers and marketing channels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.arithmetic import to_money, zero_if_null

# Minimum lifetime revenue per value tier. Other customers are bronze if revenue is positive, else prospects.
VALUE_TIER_THRESHOLDS = {"platinum": 5000, "gold": 1000, "silver": 250}
VALUE_TIERS = (*VALUE_TIER_THRESHOLDS, "bronze", "prospect")

# Maximum days since the last order for each recency status.
RECENCY_THRESHOLDS = {"active": 30, "cooling": 90, "at_risk": 180}
ENGAGEMENT_STATUSES = (*RECENCY_THRESHOLDS, "churned", "never_purchased")

# Minimum number of campaign responses for each engagement level.
RESPONSE_THRESHOLDS = {"highly_engaged": 5, "engaged": 2, "responsive": 1}

# Minimum return on ad spend (ROAS) for each campaign tier.
ROAS_THRESHOLDS = {"excellent": 5, "good": 3, "break_even": 1}
PERFORMANCE_TIERS = (*ROAS_THRESHOLDS, "underperforming")

# Health score weights and caps.
POINTS_PER_ORDER = 5
REVENUE_PER_POINT = 100
MAX_REVENUE_POINTS = 30
POINTS_PER_RESPONSE = 3
POINTS_WHEN_ACTIVE = 20
MAX_HEALTH_SCORE = 100

# Marketing channel rules as (channel, mediums, sources), in order of precedence.
CHANNEL_RULES = (
    ("paid_search", ["cpc", "ppc"], []),
    ("paid_social", ["paid_social"], ["facebook", "instagram", "linkedin"]),
    ("email", ["email"], []),
    ("organic_search", ["organic"], []),
    ("organic_social", ["social"], []),
    ("referral", ["referral"], []),
    ("direct", [], ["(direct)"]),
)
PAID_CHANNELS = ("paid_search", "paid_social")


def first_matching_label(
    rules: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def value_tier(revenue: Column) -> Column:
    rules = [
        (tier, revenue >= threshold)
        for tier, threshold in VALUE_TIER_THRESHOLDS.items()
    ]
    return first_matching_label([*rules, ("bronze", revenue > 0)], "prospect")


def engagement_status(days_since_order: Column) -> Column:
    rules = [
        (status, days_since_order <= max_days)
        for status, max_days in RECENCY_THRESHOLDS.items()
    ]
    return first_matching_label(
        [("never_purchased", days_since_order.isNull()), *rules], "churned"
    )


def engagement_level(responses: Column) -> Column:
    rules = [
        (level, responses >= threshold)
        for level, threshold in RESPONSE_THRESHOLDS.items()
    ]
    return first_matching_label(rules, "unresponsive")


def health_score(
    orders: Column, revenue: Column, responses: Column, days_since_order: Column
) -> Column:
    """Score customer health from orders, revenue, responses and recency. Net refunds can make it negative."""
    points = [
        zero_if_null(orders) * POINTS_PER_ORDER,
        F.least(to_money(revenue) / REVENUE_PER_POINT, F.lit(MAX_REVENUE_POINTS)),
        zero_if_null(responses) * POINTS_PER_RESPONSE,
        F.when(
            days_since_order <= RECENCY_THRESHOLDS["active"], POINTS_WHEN_ACTIVE
        ).otherwise(0),
    ]
    return F.least(F.round(sum(points)), F.lit(MAX_HEALTH_SCORE)).try_cast("int")


def performance_tier(conversion_value: Column, spend: Column) -> Column:
    """Assign a tier by unrounded ROAS. Multiplying the decimal spend keeps comparisons exact at tier boundaries."""
    positive_spend = F.when(spend > 0, spend)
    rules = [
        (tier, conversion_value >= positive_spend * threshold)
        for tier, threshold in ROAS_THRESHOLDS.items()
    ]
    return first_matching_label(rules, "underperforming")


def channel_group(source: Column, medium: Column) -> Column:
    rules = [
        (channel, medium.isin(mediums) | source.isin(sources))
        for channel, mediums, sources in CHANNEL_RULES
    ]
    return first_matching_label(rules, "other")
