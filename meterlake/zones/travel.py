"""All-pairs shortest travel times between zones, including pairs with no direct trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import duration_seconds
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.labels import filter_valid
from meterlake.operators.ordering import (
    histogram,
    order_statistics,
    percentile_position,
)
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS
from meterlake.sources.scratch import drop_materialized, materialize_with_metrics

MIN_LEG_SECONDS = 60
MAX_LEG_SECONDS = 6 * 3600
RELAXATIONS_PER_JOB = 3
# Each leg yields one onward move, plus at most two self-loops at its destination.
MOVES_PER_LEG = 3


def build_direct_legs(trips: DataFrame) -> DataFrame:
    """Return the exact (lower) median duration of each route between distinct zones, ignoring implausible trips."""
    durations_df = (
        filter_valid(trips)
        .filter("pu_location_id != do_location_id")
        .withColumn("seconds", duration_seconds(PICKUP, DROPOFF))
        .filter(F.col("seconds").between(MIN_LEG_SECONDS, MAX_LEG_SECONDS))
    )
    histogram_df = histogram(durations_df, [*ROUTE_COLUMNS, "seconds"])
    median = {"direct_seconds": percentile_position(50)}
    return order_statistics(
        histogram_df, ROUTE_COLUMNS, "seconds", median, bounded=True
    ).drop("value_count")


def quickest_times(trips: DataFrame) -> DataFrame:
    """Return the shortest travel time for each pair of zones connected by legs from ``build_direct_legs``.

    Runs Bellman-Ford from all origins at once. Paths are partitioned by origin, so several relaxations run in one
    stage. Only paths that improved in the last step are extended, and only by legs with no known faster detour.
    """
    is_shortest_leg = F.col("best_seconds") == F.col("direct_seconds")
    metric_exprs = {
        "improved": F.count_if("improved"),
        "legs": F.count_if(is_shortest_leg),
    }
    paths_df = build_direct_legs(trips).selectExpr(
        *ROUTE_COLUMNS, "direct_seconds AS best_seconds", "direct_seconds"
    )
    paths_df, metrics = materialize_with_metrics(
        paths_df.withColumn("improved", F.lit(True)), **metric_exprs
    )

    # The first relaxation alone identifies most of the legs that can be pruned.
    num_relaxations = 1
    while metrics["improved"]:
        previous_df = paths_df
        moves_df = broadcast_if_small(
            _build_moves(paths_df.filter(is_shortest_leg)),
            MOVES_PER_LEG * metrics["legs"],
        )
        # The data is small but compute-heavy, so spread it over all cores instead of coalescing partitions by size.
        paths_df = paths_df.repartition(
            trips.sparkSession.sparkContext.defaultParallelism, "pu_location_id"
        )
        for _ in range(num_relaxations):
            paths_df = _relax_paths(paths_df, moves_df)
        paths_df, metrics = materialize_with_metrics(paths_df, **metric_exprs)
        drop_materialized(previous_df)
        num_relaxations = RELAXATIONS_PER_JOB
    return paths_df.drop("improved")


def _build_moves(legs_df: DataFrame) -> DataFrame:
    """Build the moves for paths ending at ``via``: a self-loop, plus outgoing legs if the path just ``improved``."""
    outgoing_df = legs_df.selectExpr(
        "pu_location_id AS via",
        "do_location_id AS next",
        "direct_seconds AS seconds",
        "true AS improved",
    )
    destinations_df = legs_df.selectExpr("do_location_id AS via").distinct()
    self_loops_df = destinations_df.selectExpr(
        "via", "via AS next", "0 AS seconds", "explode(array(true, false)) AS improved"
    )
    return outgoing_df.unionByName(self_loops_df)


def _relax_paths(paths_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    is_self_loop = F.col("next") == F.col("via")
    min_seconds = F.min(F.col("best_seconds") + F.col("seconds"))
    return (
        paths_df.withColumnRenamed("do_location_id", "via")
        .join(moves_df, ["via", "improved"])
        .filter("next != pu_location_id")
        .groupBy("pu_location_id", F.col("next").alias("do_location_id"))
        .agg(
            min_seconds.alias("best_seconds"),
            F.min(F.when(is_self_loop, F.col("direct_seconds"))).alias(
                "direct_seconds"
            ),
            (
                ~min_seconds.eqNullSafe(
                    F.min(F.when(is_self_loop, F.col("best_seconds")))
                )
            ).alias("improved"),
        )
    )
