"""Predict churn probability and future revenue for each buyer.

Both models use purchases before a cutoff date as features and subsequent outcomes as labels. About a quarter
of the buyers are held out for evaluation.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.folders import materialize
from martloom.functions.arithmetic import to_money

HORIZON_DAYS = 90

# Ridge penalty, expressed as a prior sample size in buyers. It matters only for small samples.
_PRIOR_BUYERS = 2.0
# Prior weight, in purchases, of the global average order value in a buyer's expected order value.
_PRIOR_PURCHASES = 1.0
# Keeps predictions finite for buyers whose features are far outside the training range.
_MAX_LINEAR_PREDICTOR = 30.0


def build_buyer_histories(
    purchases_df: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate historical features and forecast-horizon outcomes for each buyer with a purchase before ``cutoff``."""
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    before_cutoff = days_ago > 0
    in_horizon = days_ago.between(1 - horizon_days, 0)
    by_buyer = purchases_df.dropna(subset="buyer").groupBy("buyer")
    histories_df = by_buyer.agg(
        F.count_if(before_cutoff).alias("purchases"),
        to_money(F.sum(F.when(before_cutoff, F.col("total_amount")))).alias("revenue"),
        F.min(F.when(before_cutoff, days_ago)).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        F.count_if(days_ago.between(1, horizon_days)).alias("recent_purchases"),
        (F.dayofmonth(F.min("order_date")) % 4 == 0).alias("holdout"),
        F.count_if(in_horizon).alias("next_purchases"),
        to_money(F.sum(F.when(in_horizon, F.col("total_amount")))).alias(
            "next_revenue"
        ),
    )
    return materialize(histories_df.filter(F.col("purchases") > 0))


def predict_churn(histories_df: DataFrame) -> DataFrame:
    """Use logistic regression to predict the probability that a buyer makes no purchase within the horizon."""
    churned = F.col("next_purchases") == 0
    probability = _fit_predict_glm(
        histories_df, churned.cast("double"), "binomial"
    ).alias("churn_probability")
    history_cols = ("buyer", "purchases", "revenue", "recency_days")
    return histories_df.select(
        *history_cols, churned.alias("churned"), "holdout", probability
    )


def forecast_revenue(histories_df: DataFrame) -> DataFrame:
    """Forecast each buyer's revenue as expected purchases (Poisson regression) times expected order value.

    Order values are too heavy-tailed to regress on directly. Predictions are calibrated so that their total
    matches actual revenue on the training set.
    """
    train_df = histories_df.filter(~F.col("holdout"))
    clipped_revenue = F.greatest(F.col("revenue").cast("double"), F.lit(0.0))
    avg_order_value = (
        train_df.agg(F.try_divide(F.sum(clipped_revenue), F.sum("purchases"))).first()[
            0
        ]
        or 1.0
    )
    order_value = (clipped_revenue + _PRIOR_PURCHASES * avg_order_value) / (
        F.col("purchases") + _PRIOR_PURCHASES
    )
    raw_forecast = (
        _fit_predict_glm(
            histories_df, F.col("next_purchases").cast("double"), "poisson"
        )
        * order_value
    )
    calibration_factor = (
        train_df.agg(F.try_divide(F.sum("next_revenue"), F.sum(raw_forecast))).first()[
            0
        ]
        or 0.0
    )
    return histories_df.select(
        "buyer",
        "holdout",
        F.col("revenue").alias("past_revenue"),
        F.col("next_revenue").alias("actual_revenue"),
        (raw_forecast * max(calibration_factor, 0.0)).alias("predicted_revenue"),
    )


def _build_features() -> dict[str, Column]:
    log_features = {
        f"log_{name}": F.log1p(name)
        for name in ("purchases", "recent_purchases", "recency_days", "tenure_days")
    }
    return log_features | {"silent_share": F.col("recency_days") / F.col("tenure_days")}


def _fit_predict_glm(histories_df: DataFrame, label: Column, family: str) -> Column:
    """Fit a generalised linear model on the training set and return its prediction as a column expression.

    Fitting takes only a few iterations, each of which aggregates a small matrix.
    """
    features = _build_features()
    train_df = histories_df.filter(~F.col("holdout")).withColumns(
        features | {"label": label}
    )
    num_buyers, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(0.5 if min_label is None else min_label)
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family=family, regParam=_PRIOR_BUYERS / num_buyers, tol=1e-4
    ).fit(features_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features.values(), model.coefficients)
    )
    linear_predictor = sum(terms, F.lit(model.intercept))
    exp_predictor = F.exp(F.least(linear_predictor, F.lit(_MAX_LINEAR_PREDICTOR)))
    return (
        exp_predictor / (1 + exp_predictor) if family == "binomial" else exp_predictor
    )
