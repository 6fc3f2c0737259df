"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows
from meterlake.session import get_shuffle_partitions
from meterlake.sources.scratch import drop_materialized, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edge list (``a``, ``b``) to its ``component``, identified by its smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The iteration count is logarithmic in the longest path, the edge count never grows,
    and a node's neighbours are only aggregated, never collected into a list.
    """
    oriented_edges = edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    previous = oriented_edges
    while True:
        adjacency, metrics = materialize_with_metrics(
            _with_min_neighbour(oriented_edges), unsettled=F.count_if("unsettled")
        )
        drop_materialized(previous)
        if not metrics["unsettled"]:
            return adjacency.select(
                "node", F.col("least").alias("component")
            ).distinct()
        oriented_edges = _small_star(_large_star(adjacency))
        previous = adjacency


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the minimum of the node and its neighbours as ``least``.

    A node has converged if it is smaller than all its neighbours or has only one; otherwise it is flagged as
    ``unsettled``. Once all nodes have converged, every component is a star centred on its smallest node.
    """
    adjacency = edges.select(
        explode_rows(
            {"node": "high", "neighbour": "low"}, {"node": "low", "neighbour": "high"}
        )
    )
    adjacency = _with_min_max(adjacency, "node", "neighbour")
    unsettled_sql = "lowest < node AND lowest != highest AS unsettled"
    return adjacency.selectExpr(
        "node", "neighbour", "least(node, lowest) AS least", unsettled_sql
    )


def _large_star(adjacency: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return adjacency.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = explode_rows(
        {"high": "high", "low": "lowest"}, {"high": "low", "low": "lowest"}
    )
    return (
        _with_min_max(edges, "high", "low")
        .select(new_edges)
        .filter("high != low")
        .distinct()
    )


def _with_min_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add each key's ``lowest`` and ``highest`` value. Keys are salted and pre-aggregated to avoid skew."""
    salted = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(value), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    key_window = Window.partitionBy(key)
    min_max = salted.groupBy(key, "salt").agg(
        F.min(F.min(value)).over(key_window).alias("lowest"),
        F.max(F.max(value)).over(key_window).alias("highest"),
    )
    return salted.join(min_max, [key, "salt"]).drop("salt")
