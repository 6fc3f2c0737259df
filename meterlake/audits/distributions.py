"""Distribution-based audits for drift and outliers, complementing the fixed-threshold rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import format_month, weekday_name
from meterlake.functions.columns import explode_rows, sum_or_zero, sum_columns
from meterlake.functions.rules import MAX_PLAUSIBLE_MILES, MAX_PLAUSIBLE_MINUTES
from meterlake.operators import ordering
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.labels import filter_known_routes, filter_valid
from meterlake.operators.ordering import histogram
from meterlake.schemas import PICKUP, PICKUP_MONTH, ROUTE_COLUMNS, TRIP_MEASURES
from meterlake.sources.scratch import materialize, materialize_with_metrics

AMOUNT_TOLERANCE = 0.005
# Daily counts within this many Poisson standard deviations of the baseline are treated as noise.
Z_SCORE_THRESHOLD = 3
# The current anomaly thresholds, along with alternatives to evaluate.
CANDIDATE_THRESHOLDS = {
    "trip_duration_minutes": (60, 120, 180, MAX_PLAUSIBLE_MINUTES, 720, 1440),
    "trip_distance": (20, 30, 50, MAX_PLAUSIBLE_MILES, 200, 1000),
}


def monthly_drift(
    trips: DataFrame, measures: Sequence[str] = TRIP_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months of valid trips, per measure."""
    values = (
        filter_valid(trips)
        .unpivot(PICKUP_MONTH, list(measures), "measure", "value")
        .filter(F.isnotnull("value"))
    )
    # Emit each value twice: once for its own month and once as the baseline for the next month.
    month_start = F.col(PICKUP_MONTH).cast("date")
    comparison_rows = explode_rows(
        {"month_start": month_start, "own": "copies", "prior": F.lit(0)},
        {
            "month_start": F.add_months(month_start, 1),
            "own": F.lit(0),
            "prior": "copies",
        },
    )
    value_counts = (
        histogram(values, values.columns)
        .select("measure", "value", comparison_rows)
        .groupBy("measure", "month_start", "value")
        .agg(*sum_columns("own", "prior"))
    )
    cumulative_counts = ordering.with_running_totals(
        ordering.bucket_by_magnitude(value_counts, "value"),
        keys=["measure", "month_start"],
        order=["value"],
        weights=["own", "prior"],
        wanted="own_total > 0 AND prior_total > 0",
    )
    cdf_gap = F.expr(
        "abs((own_before + own) / own_total - (prior_before + prior) / prior_total)"
    )
    return cumulative_counts.groupBy(
        "measure", format_month("month_start").alias(PICKUP_MONTH)
    ).agg(
        F.max("own_total").alias("value_count"),
        F.max("prior_total").alias("previous_count"),
        F.max(cdf_gap).alias("max_cdf_gap"),
    )


def route_fare_outliers(
    trips: DataFrame, factor: float = 2, min_route_trips: int = 3
) -> DataFrame:
    """Return valid trips whose fare exceeds ``factor`` times the exact median fare of their route."""
    fares = (
        filter_known_routes(filter_valid(trips))
        .filter("fare_amount > 0")
        .select("vendor_id", PICKUP, *ROUTE_COLUMNS, "fare_amount")
    )
    median_positions = {
        "low": ordering.percentile_position(50),
        "high": ordering.upper_middle_position,
    }
    medians = (
        ordering.order_statistics(
            histogram(fares, [*ROUTE_COLUMNS, "fare_amount"]),
            ROUTE_COLUMNS,
            "fare_amount",
            median_positions,
        )
        .selectExpr(
            *ROUTE_COLUMNS,
            "value_count AS route_trips",
            "(low + high) / 2 AS route_median",
        )
        .filter(F.col("route_trips") >= min_route_trips)
    )
    medians, metrics = materialize_with_metrics(medians, routes=F.count("*"))
    return (
        fares.join(broadcast_if_small(medians, metrics["routes"]), list(ROUTE_COLUMNS))
        .filter(
            F.col("fare_amount") - factor * F.col("route_median") > AMOUNT_TOLERANCE
        )
        .select(*fares.columns, "route_trips", "route_median")
    )


def daily_volume_alerts(
    trips: DataFrame, tolerance: float = 0.5, weeks: int = 4
) -> DataFrame:
    """Return dates with unusually low or high trip counts, such as a day missing from or duplicated in a file.

    The baseline is the median for the same weekday over ``weeks`` weeks on either side. A date is flagged if its
    deviation exceeds both ``tolerance`` times the baseline and the noise threshold. Every date from the first
    month through the last is checked, so truncated files are detected too.
    """
    daily_counts = materialize(
        trips.groupBy(F.col("pickup_date").alias("date_day")).agg(
            F.count("*").alias("trips")
        )
    )
    date_range = F.sequence(
        F.trunc(F.min("date_day"), "month"), F.last_day(F.max("date_day"))
    )
    weekday_window = (
        Window.partitionBy("day_of_week").orderBy("date_day").rowsBetween(-weeks, weeks)
    )
    actual = F.col("trips")
    baseline = F.col("usual_trips")
    return (
        daily_counts.select(F.explode(date_range).alias("date_day"))
        .withColumn("day_of_week", weekday_name("date_day"))
        .join(daily_counts, "date_day", "left")
        .fillna({"trips": 0})
        .withColumn("usual_trips", F.percentile(actual, 0.5).over(weekday_window))
        .filter(
            F.abs(actual - baseline)
            > F.greatest(tolerance * baseline, Z_SCORE_THRESHOLD * F.sqrt(baseline + 1))
        )
        .withColumn("ratio", F.try_divide(actual, baseline))
    )


def anomaly_limit_sweep(
    trips: DataFrame, limits: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """For each measure and candidate threshold, count the valid trips it would flag and average the rest.

    All thresholds are evaluated in a single scan, without shuffling trip rows.
    """
    threshold_stats = []
    for measure, thresholds in limits.items():
        for threshold in thresholds:
            is_flagged = F.col(measure) > threshold
            threshold_stats.append(
                {
                    "measure": F.lit(measure),
                    "upper_limit": F.lit(float(threshold)),
                    "flagged_trips": F.count_if(is_flagged),
                    "flagged_share": F.try_divide(F.count_if(is_flagged), F.count("*")),
                    "flagged_billed": sum_or_zero("total_amount", where=is_flagged),
                    "mean_of_rest": F.avg(F.when(~is_flagged, F.col(measure))),
                }
            )
    return (
        filter_valid(trips)
        .select(explode_rows(*threshold_stats))
        .filter(F.isnotnull("flagged_share"))
    )
