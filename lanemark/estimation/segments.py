"""Cluster similar routes into segments that can be managed together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.estimation.features import repartition_deterministically
from lanemark.reports import measures as m
from lanemark.sources.scratch import materialize

_SHARE_COLUMNS = ("spot_share", "loss_share", "fallback_share")


def build_route_profiles(balances: DataFrame, min_orders: int = 2) -> DataFrame:
    """Count compared orders per route and compute the shares of spot orders, losses and fallback comparisons."""
    conditions = (F.col("is_spot"), m.is_loss(), F.col("is_fallback"))
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for condition, name in zip(conditions, _SHARE_COLUMNS, strict=True)
    )
    profiles = (
        m.compared(m.filter_routed_orders(balances))
        .groupBy("route_key")
        .agg(m.compared_orders(), *shares)
    )
    return profiles.filter(F.col("compared_orders") >= min_orders)


def with_segments(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 3, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column using k-means on log volume and the three shares, all standardised.

    Fits ``num_runs`` models and keeps the one with the lowest training cost. Segment 0 has the highest-volume routes.
    """
    profiles = materialize(profiles)
    features = [F.log("compared_orders"), *map(F.col, _SHARE_COLUMNS)]
    route_count, distinct_count, *feature_stats = profiles.agg(
        F.count("*"),
        F.count_distinct(*features),
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in features),
    ).first()
    if distinct_count < 2:
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = F.array(
        *(
            _standardise(x, *stats)
            for x, stats in zip(features, feature_stats, strict=True)
        )
    )
    training = repartition_deterministically(
        profiles, ["route_key"], route_count
    ).withColumn("features", array_to_vector(scaled_features))
    models = (
        KMeans(k=min(num_segments, distinct_count), seed=seed + run, maxIter=300).fit(
            training
        )
        for run in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    return best_model.transform(training).select(
        *profiles.columns, F.lit(segment_ids)[F.col("prediction")].alias("segment")
    )


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    # Round off floating-point noise, which varies with the order of summation.
    return F.round((value - mean) / stddev, 9) if stddev > 1e-12 else F.lit(0.0)
