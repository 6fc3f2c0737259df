"""Detect near-duplicate trips resent with clock drift, which exact duplicate detection misses.

Two records are linked if they match on ``MATCH_COLUMNS`` and both their pickup and dropoff times differ by at most
the allowed drift. A cluster is a set of transitively linked records.

To avoid a pairwise self-join of records, each is mapped to a point (``x`` = pickup, ``y`` = dropoff) on a grid whose
cell width equals the drift. All records in a cell are therefore linked and aggregate to a single row, however many
there are. A cell can only link to its eight neighbours, and the clusters are the connected components of the
resulting sparse graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    from_epoch_micros,
)
from meterlake.functions.columns import any_null, explode_rows, floor_to_multiple
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.components import connected_components
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS
from meterlake.sources.scratch import materialize, materialize_with_metrics

# Columns that must match exactly across all records of a resent trip.
MATCH_COLUMNS = ("vendor_id", *ROUTE_COLUMNS, "total_amount")
# A cell is identified by its lower-left corner.
CELL_KEY = (*MATCH_COLUMNS, "cell_x", "cell_y")
CELLS_PER_BLOCK = 1024
# (x, y) offsets to four of a cell's eight neighbours, so each adjacent pair is compared only once.
NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def resent_clusters(trips: DataFrame, drift_seconds: int = 60) -> DataFrame:
    """Return one row per cluster of two or more records, with its match columns, ``trips`` count and time range."""
    drift_micros = drift_seconds * MICROS_PER_SECOND
    points = (
        trips.filter(~any_null([*MATCH_COLUMNS, DROPOFF]))
        .select(
            *MATCH_COLUMNS,
            to_epoch_micros(PICKUP).alias("x"),
            to_epoch_micros(DROPOFF).alias("y"),
        )
        .withColumns(
            {
                "cell_x": floor_to_multiple("x", drift_micros),
                "cell_y": floor_to_multiple("y", drift_micros),
            }
        )
    )
    cells = points.groupBy(*CELL_KEY).agg(
        F.count("*").alias("trips"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
    cells = materialize(
        _drop_isolated_records(cells, drift_micros).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    components = connected_components(_find_cell_links(cells, points, drift_micros))
    return (
        cells.join(components, "node", "left")
        .groupBy(*MATCH_COLUMNS, F.coalesce("component", "node"))
        .agg(
            F.sum("trips").alias("trips"),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
            F.max("max_y").alias("max_y"),
        )
        .filter(F.col("trips") > 1)
        .select(
            *MATCH_COLUMNS,
            "trips",
            from_epoch_micros("min_x").alias("first_pickup"),
            from_epoch_micros("max_x").alias("last_pickup"),
            from_epoch_micros("max_y").alias("last_dropoff"),
        )
    )


def _drop_isolated_records(cells: DataFrame, drift_micros: int) -> DataFrame:
    """Drop single-record cells with no neighbour along the pickup axis. This prunes nearly all cells."""
    # Partition by time block to avoid skew from sorting a popular route and amount in a single task. Cells on a
    # block boundary are always kept, since their neighbours may be in another partition.
    x = F.col("cell_x")
    block_width = CELLS_PER_BLOCK * drift_micros
    block_window = Window.partitionBy(
        *MATCH_COLUMNS, floor_to_multiple(x, block_width)
    ).orderBy(x)
    is_on_boundary = F.pmod(x + drift_micros, block_width) <= drift_micros
    has_neighbor = (x - F.lag(x).over(block_window) <= drift_micros) | (
        F.lead(x).over(block_window) - x <= drift_micros
    )
    return (
        cells.withColumn("keep", (F.col("trips") > 1) | has_neighbor | is_on_boundary)
        .filter("keep")
        .drop("keep")
    )


def _find_cell_links(
    cells: DataFrame, points: DataFrame, drift_micros: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between adjacent cells that contain a linked pair of records."""
    pairs, metrics = materialize_with_metrics(
        _find_candidate_cell_pairs(cells, drift_micros),
        unproven=F.count_if(~F.col("proven")),
    )
    edges = pairs.filter("proven").select("a", "b")
    if metrics["unproven"]:
        edges = edges.union(
            _find_diagonal_links(
                pairs.filter("NOT proven"), metrics["unproven"], points, drift_micros
            )
        )
    return edges


def _find_candidate_cell_pairs(cells: DataFrame, drift_micros: int) -> DataFrame:
    """Return pairs of adjacent cells whose bounding boxes are within ``drift_micros`` of each other.

    This guarantees a link unless the cells are diagonal neighbours, where the nearest box corners may hold no record.
    """
    offsets = explode_rows(
        *({"step_x": F.lit(x), "step_y": F.lit(y)} for x, y in NEIGHBOR_OFFSETS)
    )
    box_distance = F.expr(
        "greatest(there.min_x - here.max_x, there.min_y - here.max_y, here.min_y - there.max_y)"
    )
    join_conditions = [
        *(F.col(f"here.{name}") == F.col(f"there.{name}") for name in MATCH_COLUMNS),
        F.col("here.cell_x") + F.col("step_x").cast("bigint") * drift_micros
        == F.col("there.cell_x"),
        F.col("here.cell_y") + F.col("step_y").cast("bigint") * drift_micros
        == F.col("there.cell_y"),
        box_distance <= drift_micros,
    ]
    is_orthogonal = F.col("step_x") * F.col("step_y") == 0
    return (
        cells.select("*", offsets)
        .alias("here")
        .join(cells.alias("there"), join_conditions)
        .select(
            *(f"here.{name}" for name in CELL_KEY),
            F.col("step_y").cast("bigint"),
            F.col("here.node").alias("a"),
            F.col("there.node").alias("b"),
            (
                is_orthogonal
                | (_is_degenerate_box("here") & _is_degenerate_box("there"))
            ).alias("proven"),
        )
    )


def _is_degenerate_box(cell_alias: str) -> Column:
    """Check whether a bounding box is a line or point, in which case every corner is an actual record."""
    return F.expr(
        f"{cell_alias}.min_x = {cell_alias}.max_x OR {cell_alias}.min_y = {cell_alias}.max_y"
    )


def _find_diagonal_links(
    pairs: DataFrame, pair_count: int, points: DataFrame, drift_micros: int
) -> DataFrame:
    """Return the diagonal cell pairs that are linked, checking their individual records.

    Translate cell ``b`` onto cell ``a``, flipping the y-axis if ``b`` was below ``a``. The cells are linked if a
    record in ``b`` is then less than or equal to a record in ``a`` in both coordinates, which is tested with a
    running minimum along ``x``.
    """
    cell_a = {"in_a": F.lit(True), "cell_x": "cell_x", "cell_y": "cell_y"}
    cell_b = {
        "in_a": F.lit(False),
        "cell_x": f"cell_x + {drift_micros}",
        "cell_y": f"cell_y + step_y * {drift_micros}",
    }
    pair_cells = pairs.select(
        *MATCH_COLUMNS, "a", "b", "step_y", explode_rows(cell_a, cell_b)
    )
    mirrored_y = F.col("step_y") * F.col("y")
    translated_points = points.join(
        broadcast_if_small(pair_cells, 2 * pair_count), list(CELL_KEY)
    ).select(
        "a",
        "b",
        F.pmod("x", drift_micros).alias("x"),
        F.when(F.col("in_a"), mirrored_y).alias("highest_of_a"),
        F.when(~F.col("in_a"), mirrored_y - drift_micros).alias("lowest_of_b"),
    )

    # Compute the running minimum within each second, then across seconds, to spread dense cells over several tasks.
    min_max_aggs = F.max("highest_of_a").alias("highest_of_a"), F.min(
        "lowest_of_b"
    ).alias("lowest_of_b")
    same_second_window = Window.partitionBy("a", "b", "second").orderBy("x")
    prior_seconds_window = (
        Window.partitionBy("a", "b")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        translated_points.groupBy(
            "a", "b", floor_to_multiple("x", MICROS_PER_SECOND).alias("second"), "x"
        )
        .agg(*min_max_aggs)
        .withColumn(
            "linked",
            F.min("lowest_of_b").over(same_second_window) <= F.col("highest_of_a"),
        )
        .groupBy("a", "b", "second")
        .agg(*min_max_aggs, F.bool_or("linked").alias("linked"))
        .withColumn(
            "linked",
            F.col("linked")
            | (
                F.min("lowest_of_b").over(prior_seconds_window) <= F.col("highest_of_a")
            ),
        )
        .filter("linked")
        .select("a", "b")
        .distinct()
    )
