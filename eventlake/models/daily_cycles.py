"""Compare and cluster assets by their daily profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    hypot,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from eventlake.functions.clock import HOURS_PER_DAY, hour_of_day
from eventlake.operators.events import filter_in_range_readings
from eventlake.skew.neighbours import nearest_neighbours
from eventlake.storage.scratch import materialize

_MIN_STARTS, _MAX_STARTS = 3, 10

# K-means has converged when no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 1e-7


def build_daily_profiles(readings_df: DataFrame) -> DataFrame:
    """Build each asset's mean-centred profile of averages by UTC hour, dropping assets missing any of the 24 hours."""
    means_by_hour = sort_array(collect_list(struct("hour", "mean")))["mean"]
    return (
        filter_in_range_readings(readings_df)
        .groupBy("asset_number", hour_of_day(col("ts")).alias("hour"))
        .agg(count("*").alias("rows"), avg("sensor_value").alias("mean"))
        .groupBy("asset_number")
        .agg(
            F.sum("rows").alias("reading_count"),
            means_by_hour.alias("means"),
            avg("mean").alias("level"),
        )
        .filter(size("means") == HOURS_PER_DAY)
        .withColumn("profile", transform("means", lambda mean: mean - col("level")))
        .select("asset_number", "reading_count", "profile")
    )


def find_similar_assets(readings_df: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each asset with a profile. Reported distances are exact."""
    vectors_df = build_daily_profiles(readings_df).select(
        col("asset_number").alias("id"), col("profile").alias("vector")
    )
    return nearest_neighbours(vectors_df, k).toDF(
        "asset_number", "similar_asset", "distance"
    )


def cluster_profiles(
    readings_df: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the profiles with k-means and return each asset's cluster and distance to its centroid."""
    profiles_df = materialize(build_daily_profiles(readings_df)).withColumn(
        "features", array_to_vector("profile")
    )
    num_clusters = profiles_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        clustered_df = _fit_clusters(profiles_df, num_clusters, seed).transform(
            profiles_df
        )
    else:
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids_df = clustered_df.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    distance = aggregate(
        zip_with("profile", "centre", lambda value, mean: value - mean), lit(0.0), hypot
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of fleet size.
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        "asset_number", "reading_count", "cluster_id", distance.alias("distance")
    )


def _fit_clusters(profiles_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the best of several k-means runs, since one run can reach a poor local optimum or leave a cluster empty.

    Each restart uses one more initialisation step than the previous run.
    """
    results = []
    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = kmeans.setPredictionCol("cluster_id").fit(profiles_df)
        results.append(
            (
                model.summary.clusterSizes.count(0),
                model.summary.trainingCost,
                attempt,
                model,
            )
        )
        num_empty_clusters, *_, best_model = min(results)
        if len(results) >= _MIN_STARTS and not num_empty_clusters:
            break
    return best_model
