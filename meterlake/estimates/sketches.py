"""Sketches and histograms whose size does not grow with the number of trips."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import any_null, explode_rows, sum_columns
from meterlake.functions.hashing import fingerprint
from meterlake.months import validate_months
from meterlake.operators.labels import filter_known_routes, filter_valid
from meterlake.operators.ordering import (
    histogram,
    order_statistics,
    percentile_position,
)
from meterlake.schemas import (
    TRIP_NATURAL_KEY,
    PICKUP_MONTH,
    ROUTE_COLUMNS,
    TRIP_MEASURES,
    TableSpec,
)
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize, materialize_with_metrics

PERCENTILES = (25, 50, 75, 95, 99)
# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
MERGE_BUCKETS = 128

DISTINCT_SKETCHES = TableSpec(
    "gold",
    "distinct_sketches",
    {
        PICKUP_MONTH: "string",
        "row_count": "bigint",
        "trips": "binary",
        "routes": "binary",
    },
)


def percentile_estimates(
    trips: DataFrame,
    measures: Sequence[str] = TRIP_MEASURES,
    percents: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute percentiles of each measure for valid trips, per month and overall (``all``), in a single scan.

    Uses a histogram of value counts, which stays small because values are discrete (cents, hundredths of a mile
    and seconds). Counts are merged by value, spreading the work evenly across tasks. The resulting nearest-rank
    percentiles are exact.
    """
    unpivoted = explode_rows(
        *({"measure": F.lit(name), "value": F.col(name)} for name in measures)
    )
    values_df = (
        filter_valid(trips)
        .select(F.col(PICKUP_MONTH).alias("period"), unpivoted)
        .filter("value IS NOT NULL")
    )
    monthly_df = materialize(histogram(values_df, values_df.columns))
    overall_df = monthly_df.groupBy(
        F.lit("all").alias("period"), "measure", "value"
    ).agg(*sum_columns("copies"))

    positions = {f"p{percent}": percentile_position(percent) for percent in percents}
    percentiles_df = order_statistics(
        monthly_df.unionByName(overall_df), ["period", "measure"], "value", positions
    )
    estimates = explode_rows(
        *(
            {"percent": F.lit(percent), "estimate": F.col(f"p{percent}")}
            for percent in percents
        )
    )
    return percentiles_df.select("*", estimates).select(
        "period", "measure", "percent", "value_count", "estimate"
    )


def store_distinct_sketches(
    lake: Lake, trips: DataFrame, months: Iterable[str] | None = None
) -> None:
    """Store HyperLogLog sketches of each month's trip natural keys and routes.

    Pass ``months`` when ``trips`` covers only those months, to preserve the sketches of other months.
    """
    table = lake.table(DISTINCT_SKETCHES)
    # Aggregate in two stages so that no single task receives a sketch from every task that read the month.
    by_bucket = trips.withColumn(
        "share", F.spark_partition_id() % MERGE_BUCKETS
    ).groupBy(PICKUP_MONTH, "share")
    partial_df = by_bucket.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(fingerprint(TRIP_NATURAL_KEY), HLL_LG_CONFIG_K).alias("trips"),
        F.hll_sketch_agg(
            F.when(~any_null(ROUTE_COLUMNS), fingerprint(ROUTE_COLUMNS)),
            HLL_LG_CONFIG_K,
        ).alias("routes"),
    )
    union_aggs = (F.hll_union_agg(name).alias(name) for name in ("trips", "routes"))
    sketches_df = partial_df.groupBy(PICKUP_MONTH).agg(
        *sum_columns("row_count"), *union_aggs
    )
    if months is not None:
        other_months_df = table.read().filter(
            ~F.col(PICKUP_MONTH).isin(validate_months(months))
        )
        sketches_df = sketches_df.unionByName(other_months_df).hint("rebalance")
    table.overwrite(sketches_df)


def distinct_estimates(lake: Lake) -> DataFrame:
    """Estimate distinct trips and routes per month and overall (``all``), reading only the stored sketches."""
    sketches_df = lake.table(DISTINCT_SKETCHES).read()
    estimates_df = sketches_df.rollup(F.col(PICKUP_MONTH).alias("period")).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
    )
    return estimates_df.fillna({"period": "all"})


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the routes that account for at least one in ``one_in`` valid trips with a known route.

    Routes are pairs of zones, so each task's exact counts take no more space than a heavy-hitter sketch of
    useful accuracy. These partial counts are merged instead of sketches, so the results are exact.
    """
    counts_df = (
        filter_known_routes(filter_valid(trips))
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("estimated_trips"))
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df, trips=F.sum("estimated_trips")
    )
    with_total_df = counts_df.withColumn(
        "all_trips", F.lit(metrics["trips"]).cast("bigint")
    )
    return with_total_df.filter(F.col("estimated_trips") * one_in >= F.col("all_trips"))
