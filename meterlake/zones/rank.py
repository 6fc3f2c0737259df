"""Weighted PageRank over the graph of trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import (
    explode_rows,
    sum_or_zero,
    sum_where,
    sum_columns,
)
from meterlake.operators.labels import filter_known_routes, filter_valid
from meterlake.operators.ordering import histogram
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# A virtual state outside the range of zone IDs, through which all teleports to a random zone are routed.
TELEPORT_STATE = 2**40
ITERATIONS_PER_JOB = 6


def flow_ranks(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's departures, arrivals and PageRank ``score`` (its stationary probability).

    With probability ``damping``, the random walk follows one of the zone's outgoing trips. Otherwise, or if there
    are none, it teleports to a random zone. Iteration stops when a step's L1 change is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("the scores only settle for a damping between 0 and 1")
    routes_df = materialize(
        histogram(filter_known_routes(filter_valid(trips)), ROUTE_COLUMNS).toDF(
            "source", "target", "trips"
        )
    )
    zones_df, zone_metrics = materialize_with_metrics(
        _compute_zone_totals(routes_df), zones=F.count("*")
    )
    transitions_df = materialize(
        _build_transitions(routes_df, zones_df, max(zone_metrics["zones"], 1), damping)
    )

    ranks_df = (
        transitions_df.filter(F.col("source") == TELEPORT_STATE)
        .groupBy("target")
        .agg(F.sum("chance").alias("share"))
    )
    while True:
        previous_df = ranks_df
        for _ in range(ITERATIONS_PER_JOB):
            ranks_df = _power_iteration_step(transitions_df, ranks_df)
        ranks_df, step_metrics = materialize_with_metrics(
            ranks_df,
            moved=sum_or_zero("abs(share - previous_share)"),
            in_zones=sum_where("share", F.col("target") != TELEPORT_STATE),
        )
        drop_materialized(previous_df)
        if step_metrics["moved"] < tolerance:
            score = (F.col("share") / step_metrics["in_zones"]).alias("score")
            return zones_df.join(
                ranks_df.select(F.col("target").alias("location_id"), score),
                "location_id",
            )


def _compute_zone_totals(routes_df: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        {"location_id": "source", "departures": "trips", "arrivals": F.lit(0)},
        {"location_id": "target", "departures": F.lit(0), "arrivals": "trips"},
    )
    return (
        routes_df.select(endpoints)
        .groupBy("location_id")
        .agg(*sum_columns("departures", "arrivals"))
    )


def _build_transitions(
    routes_df: DataFrame, zones_df: DataFrame, zone_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``source`` to ``target``.

    Routing all teleports through one virtual state takes two rows per zone instead of one per pair of zones, and
    leaves the zones' relative ranks unchanged. Zero-probability self-loops carry each state's rank into the next
    step for the convergence check.
    """
    trip_transitions_df = routes_df.join(
        zones_df, F.col("source") == F.col("location_id")
    ).select(
        "source",
        "target",
        (damping * F.col("trips") / F.col("departures")).alias("chance"),
    )
    zone = F.col("location_id")
    teleport = F.lit(TELEPORT_STATE)
    virtual_transitions = explode_rows(
        {
            "source": zone,
            "target": teleport,
            "chance": F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0),
        },
        {"source": teleport, "target": zone, "chance": F.lit(1 / zone_count)},
        {"source": zone, "target": zone, "chance": F.lit(0.0)},
        {"source": teleport, "target": teleport, "chance": F.lit(0.0)},
    )
    return trip_transitions_df.unionByName(zones_df.select(virtual_transitions))


def _power_iteration_step(transitions_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Propagate ranks one step. The output is partitioned by the next join key, so each step needs one shuffle."""
    source_ranks_df = ranks_df.selectExpr("target AS source", "share").hint(
        "shuffle_hash"
    )
    return (
        transitions_df.join(source_ranks_df, "source")
        .groupBy("target")
        .agg(
            F.expr("sum(share * chance) AS share"),
            F.expr("max(IF(source = target, share, 0)) AS previous_share"),
        )
    )
