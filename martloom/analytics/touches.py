"""Attribute purchases to the CRM campaigns that customers responded to.

A touch is a response with a non-null customer, campaign and timestamp. Purchases are never joined to individual
touches: touches are pre-aggregated by day, so the work per purchase is bounded by the length of the attribution
window, even for a customer with millions of both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.folders import materialize
from martloom.functions.arithmetic import to_money, safe_divide
from martloom.functions.times import truncate_to_day
from martloom.operators.joins import lookup_join, union_all
from martloom.operators.latest import latest_per_key

# Attribution window: a touch is eligible for purchases on the same day and up to this many days later.
WINDOW_DAYS = 30

TOUCH_ORDER = ("responded_at", "campaign_id")


def filter_touches(responses: DataFrame) -> DataFrame:
    """Return responses with a non-null customer, campaign and timestamp. Duplicates are not removed."""
    return responses.select("customer_id", "campaign_id", "responded_at").dropna()


def _period_index(day: Column | str, window_days: int) -> Column:
    """Bucket a date into a period for range joins. A period is as long as the window, so a window spans at most two."""
    return F.floor(F.unix_date(day) / (window_days + 1))


def _explode_to_periods(daily_touches: DataFrame, window_days: int) -> DataFrame:
    periods = F.sequence(
        _period_index("day", window_days),
        _period_index(F.date_add("day", window_days), window_days),
    )
    return daily_touches.withColumn("period", F.explode(periods))


def attribute_last_touch(
    purchases: DataFrame, responses: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each purchase with its customer's latest touch in the attribution window, if any."""
    touches = filter_touches(responses).withColumn(
        "day", truncate_to_day("responded_at")
    )
    last_touch_per_day = latest_per_key(touches, ["customer_id", "day"], TOUCH_ORDER)
    # Each collected list is bounded: at most one entry per day across two periods.
    candidate_touches = (
        _explode_to_periods(last_touch_per_day, window_days)
        .groupBy("customer_id", "period")
        .agg(F.collect_list(F.struct("day", *TOUCH_ORDER)).alias("nearby"))
    )
    eligible_touches = F.filter(
        "nearby",
        lambda touch: F.datediff("order_date", touch["day"]).between(0, window_days),
    )
    purchases_with_period = purchases.withColumn(
        "period", _period_index("order_date", window_days)
    )
    joined = lookup_join(
        purchases_with_period, candidate_touches, ["customer_id", "period"]
    )
    return joined.withColumn("touch", F.array_max(eligible_touches)).select(
        "order_id",
        "customer_id",
        "total_amount",
        "touch.campaign_id",
        "touch.responded_at",
        F.datediff("order_date", "touch.day").alias("days_to_purchase"),
    )


def compute_multi_touch_attribution(
    purchases: DataFrame, responses: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each campaign's revenue under first-touch, last-touch and linear attribution."""
    daily_touches = materialize(
        filter_touches(responses)
        .distinct()
        .groupBy(
            "customer_id", truncate_to_day("responded_at").alias("day"), "campaign_id"
        )
        .agg(
            F.count("*").alias("touches"),
            F.min("responded_at").alias("first"),
            F.max("responded_at").alias("last"),
        )
    )
    timeline = materialize(
        _build_customer_timeline(purchases, daily_touches, window_days)
    )

    # To avoid double counting, purchases also in the window of the campaign's next touch are assigned to that touch.
    campaign_window = Window.partitionBy("customer_id", "campaign_id").orderBy("day")
    purchase_upper_bound = F.least(
        "bought_in_reach", F.lead("bought_before").over(campaign_window)
    )
    attributable_days = timeline.filter("bought_in_reach > bought_before")
    linear_credits = lookup_join(
        daily_touches, attributable_days, ["customer_id", "day"], "inner"
    ).select(
        "campaign_id",
        (purchase_upper_bound - F.col("bought_before")).alias("purchases"),
        (F.col("touches") * F.col("earned_per_touch")).alias("linear_revenue"),
    )
    single_touch_credits = [
        timeline.selectExpr(
            "opener AS campaign_id", "amount AS first_touch_revenue"
        ).dropna(),
        timeline.selectExpr(
            "closer AS campaign_id", "amount AS last_touch_revenue"
        ).dropna(),
    ]
    by_campaign = union_all([linear_credits, *single_touch_credits]).groupBy(
        "campaign_id"
    )
    return by_campaign.agg(
        F.sum("purchases").alias("purchases"),
        to_money(F.sum("first_touch_revenue")).alias("first_touch_revenue"),
        to_money(F.sum("last_touch_revenue")).alias("last_touch_revenue"),
        F.sum("linear_revenue").alias("linear_revenue"),
    )


def _build_customer_timeline(
    purchases: DataFrame, daily_touches: DataFrame, window_days: int
) -> DataFrame:
    """Return one row per customer and day with a touch or a purchase.

    ``amount`` is the day's revenue, and ``opener`` and ``closer`` are its first-touch and last-touch campaigns.
    ``earned_per_touch`` is the linear credit for each touch on that day. ``bought_before`` and ``bought_in_reach``
    are the customer's cumulative purchase counts before that day and at the end of its attribution window.
    """
    events = union_all(
        [
            daily_touches,
            purchases.selectExpr(
                "customer_id", "order_date AS day", "total_amount"
            ).dropna(),
        ]
    )
    daily = events.groupBy("customer_id", "day").agg(
        F.sum("touches").alias("touches"),
        F.min(F.when(F.col("touches") > 0, F.struct("first", "campaign_id"))).alias(
            "first"
        ),
        F.max(F.when(F.col("touches") > 0, F.struct("last", "campaign_id"))).alias(
            "last"
        ),
        F.count("total_amount").alias("purchases"),
        F.sum("total_amount").alias("amount"),
        F.unix_date("day").alias("day_no"),
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day_no")
    lookback = cumulative_window.rangeBetween(-window_days, 0)
    lookahead = cumulative_window.rangeBetween(0, window_days)
    with_lookback = daily.withColumns(
        {
            "opener": F.min("first").over(lookback)["campaign_id"],
            "closer": F.max("last").over(lookback)["campaign_id"],
            "share": safe_divide("amount", F.sum("touches").over(lookback)),
            "bought_before": F.sum("purchases").over(cumulative_window)
            - F.col("purchases"),
        }
    )
    return with_lookback.select(
        "customer_id",
        "day",
        "amount",
        "opener",
        "closer",
        F.sum("share").over(lookahead).alias("earned_per_touch"),
        "bought_before",
        (F.col("bought_before") + F.sum("purchases").over(lookahead)).alias(
            "bought_in_reach"
        ),
    )
