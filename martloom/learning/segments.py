"""Buyer segmentation using k-means clustering instead of fixed tier thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.folders import materialize

RFM_FEATURES = ("recency_days", "purchases", "revenue")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def with_segments(
    profiles_df: DataFrame, num_segments: int, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``segment_no``. Features are log-transformed and standardised so high spenders do not dominate."""
    profiles_df = materialize(profiles_df)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    stats = profiles_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles_df.withColumn("segment_no", F.lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
