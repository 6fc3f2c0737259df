"""Running totals and exact order statistics for groups of any size.

A window over a whole group runs in a single task, which causes skew because one vendor has most of the trips.
These operators split each group into ordered buckets instead. Only the bucket totals are combined in one task;
rows are sorted within their own bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import any_of, sum_columns
from meterlake.operators.combine import join_null_safe
from meterlake.sources.scratch import materialize

BUCKET_COLUMN = "_slice"
BUCKETS_PER_LOG_UNIT = 128

# Maps a group's value count to a 1-based position in its ascending sort order.
Position = Callable[[Column], Column]


def histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def bucket_by_magnitude(
    df: DataFrame, value_column: str, resolution: int = BUCKETS_PER_LOG_UNIT
) -> DataFrame:
    """Bucket a numeric column on a logarithmic scale, which suits amounts and requires no scan of the data."""
    value = F.nanvl(F.col(value_column).cast("double"), F.lit(math.inf))
    return df.withColumn(
        BUCKET_COLUMN, F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)
    )


def bucket_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into even buckets. The bounds are sampled, so materialize the result to keep them stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(BUCKET_COLUMN, F.spark_partition_id())
    )


def with_running_totals(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weights: Sequence[str],
    wanted: Column | str = "true",
) -> DataFrame:
    """For each weight ``w``, add ``w_before``, its sum over the group's preceding rows, and the group's ``w_total``.

    ``wanted`` is a row filter on ``w``, ``w_before`` and ``w_total``. It must be true for a contiguous range of rows
    whenever it is true for any row in that range, so that whole buckets can be pruned without being sorted.
    """
    bucket_totals = _with_window_totals(
        bucketed.groupBy(*keys, BUCKET_COLUMN).agg(*sum_columns(*weights)),
        keys,
        BUCKET_COLUMN,
        weights,
    )
    with_offsets = join_null_safe(
        bucketed, bucket_totals.filter(wanted).drop(*weights), [*keys, BUCKET_COLUMN]
    )

    running_window = (
        Window.partitionBy(*keys, BUCKET_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sums = {
        f"{weight}_before": F.col(f"{weight}_before")
        + F.sum(weight).over(running_window)
        - F.col(weight)
        for weight in weights
    }
    return with_offsets.withColumns(preceding_sums).filter(wanted).drop(BUCKET_COLUMN)


def order_statistics(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, Position],
    bounded: bool = False,
) -> DataFrame:
    """Return the values at the given positions in each group's ascending sort order, ignoring nulls.

    ``value_counts`` is a ``histogram`` of the keys and the value column. The result has one row per group, with its
    ``value_count`` and a column for each of the ``positions``. Set ``bounded`` if the value column's cardinality is
    low enough that a group's histogram needs no bucketing, which saves two shuffles.
    """
    covers_position = {
        name: (position(F.col("copies_total")) - F.col("copies_before")).between(
            1, F.col("copies")
        )
        for name, position in positions.items()
    }
    non_null = value_counts.filter(F.isnotnull(value_column))
    is_selected = any_of(covers_position.values())
    if bounded:
        selected = _with_window_totals(non_null, keys, value_column, ["copies"]).filter(
            is_selected
        )
    else:
        selected = with_running_totals(
            bucket_by_magnitude(non_null, value_column),
            keys,
            [value_column],
            ["copies"],
            wanted=is_selected,
        )
    return selected.groupBy(*keys).agg(
        F.max("copies_total").alias("value_count"),
        *(
            F.max(F.when(condition, F.col(value_column))).alias(name)
            for name, condition in covers_position.items()
        ),
    )


def percentile_position(percent: int) -> Position:
    """Return the position function for a nearest-rank percentile. The 50th percentile is the lower median."""
    return lambda count: F.ceil(count * percent / 100)


def upper_middle_position(count: Column) -> Column:
    """Return the position of the median, or of the upper median if ``count`` is even."""
    return F.floor(count / 2) + 1


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    """Like ``with_running_totals``, but using a plain window. Intended for small groups with no ties in ``order``."""
    running_window = Window.partitionBy(*keys).orderBy(order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weights:
        totals[f"{weight}_before"] = F.sum(weight).over(running_window) - F.col(weight)
        totals[f"{weight}_total"] = F.sum(weight).over(full_window)
    return df.withColumns(totals)
