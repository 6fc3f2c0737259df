"""Community detection by modularity maximization, to find service areas that contain most of their own trips.

A zone's ``degree`` is its number of trip endpoints, and a community's ``volume`` is the sum of its zones' degrees.
The ``affinity`` of two sets of zones is the number of trips between them minus the number expected from their
volumes alone. The ``area`` column identifies a zone's community.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows, deterministic_sum, sum_or_zero
from meterlake.logs import log
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.labels import filter_valid
from meterlake.operators.ordering import histogram
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import materialize, materialize_with_metrics

MOVE_FRACTION = 0.7
MIN_MOVE_FRACTION = 0.1
# Moves below the tolerance are still applied while their combined gain exceeds this multiple of the tolerance.
MIN_GAIN_TOLERANCE_FACTOR = 10


def service_areas(trips: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each zone's ``trip_ends`` and ``community_id``, the smallest zone ID in its community.

    As in the Louvain method, zones move to the neighbouring community with the highest gain, and communities merge
    once the moves converge. Iteration stops when no move or merge would raise modularity by more than ``tolerance``.

    Each job moves many zones at once, and moves that help individually can hurt in combination. Only a hash-based
    sample of them is therefore tried. If modularity does not improve, the sample fraction is halved, eventually
    falling back to the single best move, which always improves it.
    """
    graph = _ZoneGraph(trips)
    best = graph.assess(graph.zones.withColumn("area", F.col("zone")))
    fraction = MOVE_FRACTION
    for iteration in count():
        log.debug(
            "service areas: modularity %.4f, best move worth %.4f",
            best.modularity,
            best.top_gain,
        )
        if best.top_gain > tolerance or (
            fraction and best.all_gains > MIN_GAIN_TOLERANCE_FACTOR * tolerance
        ):
            candidate = graph.assess(best.after_moves(fraction, seed=iteration))
            if candidate.modularity > best.modularity:
                best, fraction = candidate, MOVE_FRACTION
            else:
                fraction = fraction / 2 if fraction / 2 >= MIN_MOVE_FRACTION else 0
        elif (merged_df := graph.after_merges(best.zones, tolerance)) is not None:
            best = graph.assess(merged_df)
            fraction = MOVE_FRACTION
        else:
            break
    return best.zones.select(
        F.col("zone").alias("location_id"),
        F.col("degree").alias("trip_ends"),
        F.min("zone").over(Window.partitionBy("area")).alias("community_id"),
    )


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each zone's current community (``area``), best ``target`` community and modularity ``gain`` from moving."""

    zones: DataFrame
    modularity: float
    all_gains: float
    top_gain: float
    top_zone: int | None

    def after_moves(self, fraction: float, seed: int) -> DataFrame:
        """Move the zone with the highest gain, plus a sampled ``fraction`` of the others with a positive gain."""
        is_sampled = F.pmod(F.xxhash64("zone", F.lit(str(seed))), 1000) < int(
            1000 * fraction
        )
        should_move = (F.col("zone") == self.top_zone) | (
            (F.col("gain") > 0) & is_sampled
        )
        return self.zones.withColumn(
            "area", F.when(should_move, F.col("target")).otherwise(F.col("area"))
        )


class _ZoneGraph:
    """An undirected graph of trips between distinct zones, with each weighted edge stored in both directions."""

    def __init__(self, trips: DataFrame):
        both_directions = explode_rows(
            {"zone": "pu_location_id", "neighbour": "do_location_id"},
            {"zone": "do_location_id", "neighbour": "pu_location_id"},
        )
        routes_df = histogram(
            filter_valid(trips).filter("pu_location_id != do_location_id"),
            ROUTE_COLUMNS,
        )
        edges_df = (
            routes_df.select(both_directions, "copies")
            .groupBy("zone", "neighbour")
            .agg(F.sum("copies").alias("weight"))
        )
        self.edges = materialize(edges_df)

        degrees_df = self.edges.groupBy("zone").agg(F.sum("weight").alias("degree"))
        self.zones, metrics = materialize_with_metrics(
            degrees_df, zones=F.count("*"), ends=F.sum("degree")
        )
        self.zone_count = metrics["zones"]
        self.trip_ends = float(metrics["ends"] or 1)

    def assess(self, assignment_df: DataFrame) -> _CommunityAssignment:
        """Compute an assignment's modularity and each zone's best move in a single job."""
        zone_columns = ["zone", "degree", "area", "volume"]
        zones_df = self._affinities(
            assignment_df, zone_columns, size=F.col("degree")
        ).groupBy(*zone_columns)
        zones_df = zones_df.agg(
            sum_or_zero("weight", where="other_area = area").alias("inside"),
            F.expr(
                "max(IF(other_area = area, NULL, struct(affinity, other_area)))"
            ).alias("best"),
        )
        degree_fraction = F.col("degree") / self.trip_ends
        current_affinity = F.col("inside") - degree_fraction * F.expr("volume - degree")
        moves_df = zones_df.select(
            "zone",
            "degree",
            "area",
            F.col("best.other_area").alias("target"),
            (2 * (F.col("best.affinity") - current_affinity) / self.trip_ends).alias(
                "gain"
            ),
            (
                (F.col("inside") - degree_fraction * F.col("volume")) / self.trip_ends
            ).alias("modularity"),
        )
        moves_df, metrics = materialize_with_metrics(
            moves_df,
            modularity=deterministic_sum("modularity"),
            all_gains=deterministic_sum("greatest(gain, 0)"),
            top_gain=F.expr("coalesce(max(gain), 0)"),
            top_zone=F.expr("max(struct(gain, zone)).zone"),
        )
        return _CommunityAssignment(moves_df, **metrics)

    def after_merges(
        self, assignment_df: DataFrame, tolerance: float
    ) -> DataFrame | None:
        """Merge communities that are mutual best matches, or return None if the gain is at most ``tolerance``."""
        match = F.expr(
            "struct(affinity, least(area, other_area) AS kept, greatest(area, other_area) AS absorbed)"
        )
        mutual_matches_df = (
            self._affinities(assignment_df, ["area", "volume"], size=F.col("volume"))
            .filter("other_area != area AND affinity > 0")
            .groupBy("area")
            .agg(F.max(match).alias("match"))
            .groupBy("match")
            .count()
            .filter("count = 2")
            .select("match.*")
        )
        pairs_df, metrics = materialize_with_metrics(
            mutual_matches_df, affinity=sum_or_zero("affinity")
        )
        if 2 * metrics["affinity"] / self.trip_ends <= tolerance:
            return None
        merged_df = assignment_df.join(
            pairs_df, F.col("area") == F.col("absorbed"), "left"
        )
        return merged_df.withColumn("area", F.coalesce("kept", "area"))

    def _affinities(
        self, assignment_df: DataFrame, group_columns: list[str], size: Column
    ) -> DataFrame:
        """Compute the ``weight`` and ``affinity`` from each group (a zone or community) to adjacent communities."""
        volume = F.sum("degree").over(Window.partitionBy("area"))
        membership_df = broadcast_if_small(
            assignment_df.select("zone", "degree", "area", volume.alias("volume")),
            self.zone_count,
        )
        return (
            self.edges.join(membership_df, "zone")
            .join(
                membership_df.toDF(
                    "neighbour", "other_degree", "other_area", "other_volume"
                ),
                "neighbour",
            )
            .groupBy(*group_columns, "other_area", "other_volume")
            .agg(F.sum("weight").alias("weight"))
            .withColumn(
                "affinity",
                F.col("weight")
                - size.cast("double") * F.col("other_volume") / self.trip_ends,
            )
        )
