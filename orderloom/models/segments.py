"""Segment customers with k-means on recency, order count and lifetime value."""

import datetime as dt
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.customer_value import build_customer_profiles
from orderloom.functions.money import finite_or_null
from orderloom.operators.frames import materialize_with_metrics
from orderloom.session import run_concurrently

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def _standardize(value: Column, mean: float | None, stddev: float) -> Column:
    if stddev < _MIN_STDDEV:
        return F.lit(0.0)
    return F.coalesce((value - mean) / stddev, F.lit(0.0))


def segment_customers(
    orders: DataFrame, as_of: dt.date, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each known customer's profile with a zero-based `segment`.

    The three features are log-transformed and standardized. K-means can converge to a poor local
    optimum, so `num_runs` seeds are fitted concurrently and the lowest-cost model is used.
    """
    profiles = build_customer_profiles(orders, as_of).withColumn(
        "recency_days", F.greatest("recency_days", F.lit(0))
    )
    log_features = [
        F.log1p(finite_or_null(name))
        for name in ("recency_days", "total_orders", "lifetime_value")
    ]
    customers, metrics = materialize_with_metrics(
        profiles,
        **{f"mean_{i}": F.avg(value) for i, value in enumerate(log_features)},
        **{
            f"spread_{i}": F.zeroifnull(F.stddev_pop(value))
            for i, value in enumerate(log_features)
        },
    )
    if all(metrics[f"spread_{i}"] < _MIN_STDDEV for i in range(len(log_features))):
        return customers.withColumn("segment", F.lit(0))

    scaled_features = [
        _standardize(value, metrics[f"mean_{i}"], metrics[f"spread_{i}"])
        for i, value in enumerate(log_features)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        orders.sparkSession, (partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
