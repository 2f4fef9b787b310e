"""Unsupervised clustering of address behaviour, to discover bots that the rules miss."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEATURES = (
    "ln(event_count)",
    "ln(peak_events)",
    "click_count / event_count",
    "category_count / event_count",
)


def cluster_addresses(
    profiles: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` using k-means on standardised volume, peak, and click and category ratios.

    Materialize ``profiles`` first, as it is scanned several times.
    """
    moments = (
        f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread)"
        for expr in _FEATURES
    )
    feature_stats = profiles.selectExpr(*moments).first()
    if not any(stats.spread for stats in feature_stats):
        return profiles.withColumn("cluster_id", F.lit(0))
    standardised = (
        (F.expr(expr) - stats.mean) / stats.spread if stats.spread else F.lit(0.0)
        for expr, stats in zip(_FEATURES, feature_stats)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
