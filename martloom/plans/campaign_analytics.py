"""Analytics jobs for ad spend, channels and campaign attribution."""

from pyspark.sql import DataFrame, SparkSession

from martloom.analytics import campaigns, journeys, touches
from martloom.models.graph import Models


def campaign_spend_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad spend with paid site traffic, including untagged spend and traffic with no matching spend.

    Returns one row per day and lowercased campaign name found in either source, using the latest extract of each.
    Only traffic from paid channels is counted.
    """
    models = Models.over(spark, data_dir)
    return campaigns.compare_spend_to_sessions(models.newest_ads, models.newest_traffic)


def channel_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly channel mix, with subtotals and session-weighted rates.

    Returns one row per month and channel, plus month subtotals, channel subtotals and a grand total, identified
    by ``grain``. Each day is counted once, using its latest extract.
    """
    return campaigns.compute_monthly_channel_mix(
        Models.over(spark, data_dir).newest_traffic
    )


def monthly_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly ad spend with shop revenue and first-time buyers.

    Returns one row per month. Uses actual shop revenue rather than platform-reported conversion value.
    """
    models = Models.over(spark, data_dir)
    return campaigns.compute_acquisition_cost(models.newest_ads, models.purchases)


def campaign_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily campaign pacing: trailing seven-day return on ad spend, cumulative spend and spend spikes.

    Returns one row per campaign and day. A spike is a day whose spend exceeds three times the mean of the previous
    14 days, provided at least five of them have data.
    """
    return campaigns.compute_daily_pacing(Models.over(spark, data_dir).newest_ads)


def ad_metric_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much early extracts differ from the final metrics, to show when a day's data is stable.

    Returns one row per platform and report age in days. Use it to size the lookback window of
    ``ad_performance_lookback_merge``.
    """
    return campaigns.compute_restatements(
        Models.over(spark, data_dir).ad_reports(pull_details=True)
    )


def purchase_last_touch(
    spark: SparkSession, data_dir: str, *, window_days: int = touches.WINDOW_DAYS
) -> DataFrame:
    """Attribute each purchase to the campaign that its customer last responded to.

    Returns one row per purchase. The attribution window covers the response date and the next ``window_days``
    days; a purchase with no eligible response has no campaign.
    """
    models = Models.over(spark, data_dir)
    return touches.attribute_last_touch(
        models.customer_purchases, models.responses, window_days
    )


def campaign_multi_touch_credit(
    spark: SparkSession, data_dir: str, *, window_days: int = touches.WINDOW_DAYS
) -> DataFrame:
    """Split purchase revenue among campaigns under first-touch, last-touch and linear attribution.

    Returns one row per CRM campaign with a response in the ``window_days`` up to a purchase. All three models
    attribute the same total revenue.
    """
    models = Models.over(spark, data_dir)
    return touches.compute_multi_touch_attribution(
        models.customer_purchases, models.responses, window_days
    )


def campaign_journey_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a customer journey through each campaign ends in a first purchase.

    A journey is a customer's sequence of responses up to the first purchase. Returns one row per CRM campaign,
    based on a Markov chain of the transitions between campaigns.
    """
    models = Models.over(spark, data_dir)
    return journeys.compute_conversion_probabilities(
        journeys.count_journey_transitions(models.responses, models.customer_purchases)
    )


def campaign_removal_effects(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Estimate the share of first purchases lost by removing each of the highest-volume campaigns.

    Returns one row for each of the top ``count`` campaigns. Uses the Markov chain from
    ``campaign_journey_conversion``, treating journeys that reach the removed campaign as ending without a purchase.
    """
    models = Models.over(spark, data_dir)
    return journeys.compute_removal_effects(
        journeys.count_journey_transitions(models.responses, models.customer_purchases),
        count,
    )
