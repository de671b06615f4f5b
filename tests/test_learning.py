"""Tests for the machine learning models, evaluated on holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martloom.learning import ad_conversions, buyer_outlook, media_mix
from martloom.learning.segments import RFM_FEATURES
from martloom.models.graph import Models
from martloom.plans import learning
from tests.sample_calendar import SAMPLE_CALENDAR
from tests.support import assert_same_rows, records, run_reference_sql

FORECAST_CUTOFF = SAMPLE_CALENDAR.report_day - timedelta(buyer_outlook.HORIZON_DAYS)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_churn_probabilities_are_calibrated_and_beat_recency_baseline(spark, large_dir):
    result = learning.churn_prediction(spark, large_dir).toArrow()
    expected = run_reference_sql("buyer_outcomes", large_dir).drop_columns(
        "actual_revenue"
    )
    assert_same_rows(result.drop_columns("churn_probability"), expected)

    buyers = result.to_pandas()
    train = buyers[~buyers.holdout]
    holdout = buyers[buyers.holdout]
    assert buyers.churn_probability.between(0, 1).all()
    assert train.churn_probability.mean() == pytest.approx(
        train.churned.mean(), abs=0.01
    )
    recency_auc = compute_roc_auc(holdout.recency_days, holdout.churned)
    assert compute_roc_auc(holdout.churn_probability, holdout.churned) > recency_auc


def test_revenue_forecast_matches_training_total_and_identifies_top_buyers(
    spark, large_dir
):
    result = learning.buyer_revenue_forecast(spark, large_dir).toArrow()
    expected = run_reference_sql("buyer_outcomes", large_dir).rename_columns(
        {"revenue": "past_revenue"}
    )
    assert_same_rows(
        result.drop_columns("predicted_revenue"),
        expected.select(result.column_names[:-1]),
    )

    buyers = result.to_pandas().astype({"past_revenue": float, "actual_revenue": float})
    train = buyers[~buyers.holdout]
    holdout = buyers[buyers.holdout]
    assert buyers.predicted_revenue.between(0, np.inf, "left").all()
    assert train.predicted_revenue.sum() == pytest.approx(train.actual_revenue.sum())

    def sum_top_quintile_revenue(rank_col: str) -> float:
        return holdout.nlargest(len(holdout) // 5, rank_col).actual_revenue.sum()

    assert sum_top_quintile_revenue("predicted_revenue") > sum_top_quintile_revenue(
        "past_revenue"
    )


def test_holdout_labels_do_not_leak_into_churn_predictions(spark, sample_dir):
    histories_df = buyer_outlook.build_buyer_histories(
        Models.over(spark, sample_dir).purchases, FORECAST_CUTOFF
    )
    perturbed_df = histories_df.withColumn(
        "next_purchases", F.expr("IF(holdout, 9, next_purchases)")
    )
    assert_same_rows(
        *(
            buyer_outlook.predict_churn(df).drop("churned")
            for df in (histories_df, perturbed_df)
        )
    )


def test_segment_clusters_are_compact_and_converged(spark, sample_dir):
    result = learning.customer_behaviour_segments(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment_no"),
        run_reference_sql("rfm_scores", sample_dir).select(["buyer", *RFM_FEATURES]),
    )

    buyers = result.to_pandas()
    log_features = np.log1p(buyers[list(RFM_FEATURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[buyers.index, buyers.segment_no].sum()
        < 0.5 * (scaled_features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == buyers.segment_no).mean() >= 0.98


def test_expected_conversions_beat_global_rate_baseline(spark, large_dir):
    result = learning.ad_conversion_prediction(spark, large_dir).toArrow()
    reference = run_reference_sql(
        "ad_performance_latest_extract", large_dir
    ).to_pandas()
    predictions = result.to_pandas()
    assert len(predictions) == len(reference.query("clicks >= 0 and conversions >= 0"))
    assert predictions.expected_conversions.between(0, np.inf, "left").all()

    train = predictions[~predictions.holdout]
    holdout = predictions[predictions.holdout]
    baseline = holdout.clicks * train.conversions.sum() / train.clicks.sum()
    errors = [
        (predicted - holdout.conversions).abs().mean()
        for predicted in (holdout.expected_conversions, baseline)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_holdout_labels_do_not_leak_into_conversion_predictions(spark, tiny_dir):
    ads_df = Models.over(spark, tiny_dir).newest_ads
    perturbed_df = ads_df.withColumn(
        "conversions", F.expr("IF(day(ad_date) % 4 = 0, conversions * 50, conversions)")
    )
    assert_same_rows(
        *(
            ad_conversions.expected_conversions(df).drop("conversions")
            for df in (ads_df, perturbed_df)
        )
    )


def test_media_mix_model_recovers_simulated_effects(spark):
    rng = np.random.default_rng(6)
    daily = pd.DataFrame({"day": [date(2023, 1, 1) + timedelta(i) for i in range(500)]})
    daily["google_ads"], daily["facebook_ads"] = rng.gamma(1.0, 100.0, (2, len(daily)))
    daily["unpaid_sessions"] = rng.uniform(500, 1500, len(daily))
    adstock = daily.google_ads.ewm(alpha=0.4).mean()
    true_lift = 900 * adstock / (adstock + daily.google_ads.mean())
    baseline = 1000 + 0.5 * daily.unpaid_sessions + 80 * (daily.index % 7 == 0)
    daily["revenue"] = baseline + true_lift + rng.normal(0, 10, len(daily))

    effects = {
        row["platform"]: row
        for row in records(
            media_mix.estimate_platform_effects(spark.createDataFrame(daily))
        )
    }
    search = effects["google_ads"]
    social = effects["facebook_ads"]
    assert search["carry_over"] == 0.6
    assert search["attributed_revenue"] == pytest.approx(true_lift.sum(), rel=0.05)
    assert search["attributed_low"] < true_lift.sum() < search["attributed_high"]
    perturbed_lift = 900 * 1.001 * adstock / (1.001 * adstock + daily.google_ads.mean())
    assert search["marginal_return"] == pytest.approx(
        (perturbed_lift - true_lift).sum() / (0.001 * search["spend"]), rel=0.05
    )
    assert 0 <= social["attributed_revenue"] < 0.1 * true_lift.sum()
    assert search["holdout_error"] < 0.2 * search["baseline_holdout_error"]
    assert (search["status"], social["status"]) == ("estimated", "no_evidence")


def test_media_mix_model_infers_baseline_from_days_without_ads_and_flags_short_series(
    spark,
):
    def estimate_search_effect(day_count: int) -> dict:
        has_ads = [i // 10 % 2 == 0 for i in range(day_count)]
        daily_rows = [
            (
                date(2024, 1, 1) + timedelta(i),
                100.0 if is_active else None,
                None,
                None,
                1000.0 + 500 * is_active,
            )
            for i, is_active in enumerate(has_ads)
        ]
        schema = "day date, google_ads double, facebook_ads double, unpaid_sessions double, revenue double"
        effects_df = media_mix.estimate_platform_effects(
            spark.createDataFrame(daily_rows, schema), draws=20
        )
        return records(effects_df.where("platform = 'google_ads'"))[0]

    long_result = estimate_search_effect(190)
    short_result = estimate_search_effect(30)
    assert (long_result["days"], long_result["status"]) == (190, "estimated")
    assert long_result["attributed_revenue"] == pytest.approx(50_000, rel=0.01)
    assert (short_result["days"], short_result["status"]) == (30, "too_few_days")
    assert (short_result["spend"], short_result["attributed_revenue"]) == (2000, None)


def test_media_mix_model_reports_both_platforms_on_sample_data(spark, sample_dir):
    effects = learning.media_mix_model(spark, sample_dir).toPandas()
    assert sorted(effects.platform) == ["facebook_ads", "google_ads"]
    assert (
        effects.drop(columns=["carry_over", "half_saturation_spend"])
        .notna()
        .all(axis=None)
    )
    assert effects.carry_over.isna().equals(effects.attributed_revenue == 0)
    assert effects.eval(
        "attributed_revenue >= 0 and 0 <= attributed_low <= attributed_high"
    ).all()
