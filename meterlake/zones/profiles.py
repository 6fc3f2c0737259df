"""Cluster zones by hourly pickup profile into types such as office, residential and nightlife areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import deterministic_sum, sum_or_zero
from meterlake.operators.labels import filter_valid
from meterlake.operators.ordering import histogram
from meterlake.schemas import PICKUP
from meterlake.sources.scratch import materialize

Centroid = list[float]
HOURS_PER_DAY = 24
# Squared distances below this are floating-point error from averaging identical profiles.
SQUARED_DISTANCE_TOLERANCE = 1e-28


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return the ``peak_hour`` and ``profile`` (24 hourly shares) of each pickup zone with enough valid trips."""
    pickups_df = (
        filter_valid(trips)
        .filter(F.isnotnull("pu_location_id"))
        .withColumn("hour", F.hour(PICKUP))
    )
    hourly_counts = F.array(
        *(
            sum_or_zero("copies", where=f"hour = {hour}")
            for hour in range(HOURS_PER_DAY)
        )
    )
    return (
        histogram(pickups_df, ["pu_location_id", "hour"])
        .groupBy("pu_location_id")
        .agg(F.sum("copies").alias("trips"), hourly_counts.alias("by_hour"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "pu_location_id",
            "trips",
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform(
                "by_hour", lambda pickup_count: pickup_count / F.col("trips")
            ).alias("profile"),
        )
    )


def rhythm_clusters(
    trips: DataFrame, clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster the zones' hourly profiles with k-means, identifying each cluster by its smallest zone ID.

    MLlib's k-means initializes from a sample that depends on the partitioning, and may leave a cluster empty. This
    implementation initializes deterministically and runs to convergence, so results are reproducible. Only the
    centroids are collected to the driver.
    """
    profiles_df = materialize(build_hourly_profiles(trips, min_trips))
    previous = None
    centroids = _seed_missing_centroids([], profiles_df, clusters)
    while centroids != previous:
        previous = centroids
        centroids = _seed_missing_centroids(
            _compute_centroids(_assign_clusters(profiles_df, centroids)),
            profiles_df,
            clusters,
        )

    assigned_df = _assign_clusters(profiles_df, centroids)
    cluster_ids_df = assigned_df.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id")
    )
    return assigned_df.join(cluster_ids_df, "cluster").select(
        "pu_location_id",
        "trips",
        "peak_hour",
        "cluster_id",
        F.sqrt("squared_distance").alias("centre_distance"),
    )


def _assign_clusters(profiles_df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's index (``cluster``) and ``squared_distance``; both are null without centroids."""
    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"), _squared_distance_to
    )
    min_distance = F.array_min("distances")
    return profiles_df.withColumn("distances", distances).withColumns(
        {
            "squared_distance": min_distance,
            "cluster": F.array_position("distances", min_distance),
        }
    )


def _squared_distance_to(centre: Column) -> Column:
    diffs = F.zip_with("profile", centre, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _compute_centroids(assigned_df: DataFrame) -> list[Centroid]:
    """Return the mean profile of each non-empty cluster."""
    means_df = (
        assigned_df.select("cluster", F.posexplode("profile").alias("hour", "share"))
        .groupBy("cluster", "hour")
        .agg((deterministic_sum("share") / F.count("*")).alias("mean"))
    )
    values = [row.mean for row in sorted(means_df.collect())]
    return [
        values[start : start + HOURS_PER_DAY]
        for start in range(0, len(values), HOURS_PER_DAY)
    ]


def _seed_missing_centroids(
    centroids: list[Centroid], profiles_df: DataFrame, num_clusters: int
) -> list[Centroid]:
    """Add centroids until there are ``num_clusters`` or every profile coincides with one.

    Each new centroid is the profile farthest from its nearest centroid. Squared distances are weighted by trip
    count, because an unusual profile in a low-traffic zone is mostly noise.
    """
    while len(centroids) < num_clusters:
        farthest = (
            _assign_clusters(profiles_df, centroids)
            .fillna({"squared_distance": 1.0})
            .filter(F.col("squared_distance") > SQUARED_DISTANCE_TOLERANCE)
            .orderBy(F.expr("trips * squared_distance").desc(), "pu_location_id")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids
