"""Statistics per vendor and month that, unlike the published means, are robust to outlier meter readings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import to_month_key
from meterlake.operators.combine import broadcast_if_small, join_null_safe, union_all
from meterlake.operators.labels import filter_valid
from meterlake.operators.ordering import (
    histogram,
    order_statistics,
    percentile_position,
)
from meterlake.operators.star import INDICATOR_KEY
from meterlake.schemas import PICKUP_MONTH
from meterlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

PERCENTILES = {"ticket": (50, 90, 99), "distance": (50, 99)}
CLIPS_PER_JOB = 4


def ticket_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact nearest-rank ``PERCENTILES`` of ticket and distance without collecting each group's values."""
    unpivoted = (
        _valid_trips_with_month_key(trips)
        .withColumnsRenamed({"total_amount": "ticket", "trip_distance": "distance"})
        .unpivot(list(INDICATOR_KEY), list(PERCENTILES), "measure", "value")
    )
    value_counts = materialize(histogram(unpivoted, unpivoted.columns))

    positions = {
        f"p{pct}": percentile_position(pct)
        for percents in PERCENTILES.values()
        for pct in percents
    }
    percentile_values = order_statistics(
        value_counts, [*INDICATOR_KEY, "measure"], "value", positions
    )
    pivot_cols = [
        F.max(F.when(F.col("measure") == measure, F.col(f"p{pct}"))).alias(
            f"{measure}_p{pct}"
        )
        for measure, percents in PERCENTILES.items()
        for pct in percents
    ]
    # One measure's value counts include nulls, so they give the trip count even for groups with only null values.
    return (
        union_all([percentile_values, value_counts.filter("measure = 'ticket'")])
        .groupBy(*INDICATOR_KEY)
        .agg(F.sum("copies").alias("total_trips"), *pivot_cols)
    )


def clipped_means(
    trips: DataFrame, measure: str = "trip_distance", deviations: float = 5
) -> DataFrame:
    """Compute sigma-clipped means, iteratively dropping values over ``deviations`` standard deviations from the mean.

    Trips are scanned once to build counts per distinct value. A group's retained values always form an interval, so
    the state is one row per group. All groups are clipped together until no more values are removed.
    """
    finite = (
        _valid_trips_with_month_key(trips)
        .filter(F.abs(measure) < math.inf)
        .withColumn("value", F.col(measure))
    )
    value_counts = materialize(histogram(finite, [*INDICATOR_KEY, "value"]))

    state, initial_metrics = materialize_with_metrics(
        _init_clip_state(value_counts), groups=F.count("*")
    )
    while True:
        previous_state = state
        for _ in range(CLIPS_PER_JOB):
            state = _sigma_clip_step(
                value_counts,
                broadcast_if_small(state, initial_metrics["groups"]),
                deviations,
            )
        state, clip_metrics = materialize_with_metrics(
            state, shrunk=F.count_if("shrunk")
        )
        drop_materialized(previous_state)
        if not clip_metrics["shrunk"]:
            return state.select(
                *INDICATOR_KEY,
                "value_count",
                "raw_mean",
                "kept_count",
                "clipped_mean",
                "rounds",
            )


def _valid_trips_with_month_key(trips: DataFrame) -> DataFrame:
    return filter_valid(trips).withColumn("year_month", to_month_key(PICKUP_MONTH))


def _init_clip_state(value_counts: DataFrame) -> DataFrame:
    """Return each group's initial state. ``reach`` is infinite, so the first iteration only computes statistics."""
    return value_counts.groupBy(*INDICATOR_KEY).agg(
        F.sum("copies").alias("value_count"),
        F.expr("sum(copies * value) / sum(copies)").alias("raw_mean"),
        # Center the sums of squares on the approximate median for numerical stability.
        F.percentile_approx("value", 0.5, 100).alias("origin"),
        F.sum("copies").alias("kept_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.lit(0).alias("rounds"),
        F.lit(0.0).alias("clipped_mean"),
        F.lit(math.inf).alias("reach"),
    )


def _sigma_clip_step(
    value_counts: DataFrame, state: DataFrame, deviations: float
) -> DataFrame:
    """Keep the remaining values within the ``reach`` threshold of the mean, then recompute the mean and threshold."""
    passthrough_cols = (*INDICATOR_KEY, "value_count", "raw_mean", "origin")
    inlier_stats = (
        join_null_safe(value_counts, state, INDICATOR_KEY)
        .filter(
            "value BETWEEN lowest AND highest AND abs(value - clipped_mean) <= reach"
        )
        .groupBy(*passthrough_cols, "rounds", F.col("kept_count").alias("count_before"))
        .agg(
            F.sum("copies").alias("kept_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.expr("sum(copies * (value - origin)) / sum(copies)").alias("mean_offset"),
            F.expr("sum(copies * pow(value - origin, 2)) / sum(copies)").alias(
                "mean_square"
            ),
        )
    )
    was_clipped = F.expr("kept_count < count_before")
    variance = F.expr("mean_square - mean_offset * mean_offset")
    # Identical values have zero variance. Use an infinite threshold so rounding error in the mean cannot drop them.
    threshold = F.when(
        F.expr("lowest < highest") & (variance > 0), deviations * F.sqrt(variance)
    ).otherwise(math.inf)
    return inlier_stats.select(
        *passthrough_cols,
        "kept_count",
        "lowest",
        "highest",
        was_clipped.alias("shrunk"),
        (F.col("rounds") + was_clipped.cast("int")).alias("rounds"),
        F.expr("origin + mean_offset").alias("clipped_mean"),
        threshold.alias("reach"),
    )
