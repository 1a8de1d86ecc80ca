"""Cluster stores by their weekday demand profile, normalized for store size."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from traywise.domain import DAYS_PER_WEEK
from traywise.operators.demand_patterns import filter_open_days
from traywise.operators.features import LABEL
from traywise.runtime import checkpoint, run_concurrently

N_SEGMENTS = 4
N_STARTS = 4
_MAX_ITERATIONS = 200


def weekday_profiles(daily_df: DataFrame) -> DataFrame:
    """Return a ``profile`` of seven usage shares summing to 1 for each store open on all weekdays."""
    weekday_means = [
        avg(when(col("dow") == dow, col(LABEL))) for dow in range(DAYS_PER_WEEK)
    ]
    weekly_total = aggregate("means", lit(0.0), lambda acc, mean: acc + mean)
    # Round so that stores with proportional demand get identical profiles.
    profile = transform("means", lambda mean: F.round(mean / weekly_total, 12))
    means_df = (
        filter_open_days(daily_df)
        .groupBy("store_id")
        .agg(array(*weekday_means).alias("means"))
    )
    return means_df.filter(weekly_total.isNotNull()).select(
        "store_id", profile.alias("profile")
    )


def segment_stores(daily_df: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each store's segment, labeled by its lowest store ID, and distance to the centroid."""
    profiles_df = checkpoint(
        weekday_profiles(daily_df).sortWithinPartitions("store_id")
    )
    if profiles_df.select("profile").distinct().count() <= n_segments:
        clustered_df = profiles_df.withColumn("cluster", col("profile"))
    else:
        clustered_df = _cluster(profiles_df, n_segments)

    centroid = array(*(avg(col("profile")[dow]) for dow in range(DAYS_PER_WEEK)))
    segments_df = clustered_df.groupBy("cluster").agg(
        F.min("store_id").alias("segment"), centroid.alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(
        broadcast(segments_df), "cluster"
    ).select(  # At most n_segments rows.
        "store_id",
        "segment",
        distance.alias("distance"),
        array_max("profile").alias("peak_share"),
    )


def _cluster(profiles_df: DataFrame, n_segments: int) -> DataFrame:
    """Cluster with the best of several k-means runs, guarding against local optima and empty clusters."""
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=n_segments,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-5,
            predictionCol="cluster",
        )
        for seed in range(N_STARTS)
    ]
    models = run_concurrently(
        profiles_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(
        models,
        key=lambda model: (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(features_df)
