"""Reports on trip demand by time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.columns import explode_rows, sum_or_zero, sum_where
from meterlake.functions.rules import MAX_PLAUSIBLE_MINUTES
from meterlake.operators.labels import (
    filter_unflagged,
    filter_known_routes,
    filter_valid,
)
from meterlake.schemas import DROPOFF, PICKUP, PICKUP_MONTH, ROUTE_COLUMNS


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count and average ticket, duration and speed by pickup weekday and hour, excluding anomalies."""
    is_moving = "trip_distance > 0 AND trip_duration_minutes > 0"
    hours_moving = sum_where("trip_duration_minutes", is_moving) / 60
    return (
        filter_unflagged(trips)
        .groupBy(
            clock.weekday_name("pickup_date").alias("day_of_week"),
            F.hour(PICKUP).alias("pickup_hour"),
            clock.is_weekend("pickup_date").alias("is_weekend"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg("total_amount").alias("avg_ticket"),
            F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
            (sum_where("trip_distance", is_moving) / hours_moving).alias("speed_mph"),
        )
    )


def top_routes(trips: DataFrame, per_month: int = 10) -> DataFrame:
    """Return each month's top routes by trip count. Each task sends only its local top N to the final ranking."""
    rank_window = Window.partitionBy(PICKUP_MONTH).orderBy(
        F.desc("trips"), *ROUTE_COLUMNS
    )
    return (
        filter_known_routes(filter_valid(trips))
        .groupBy(PICKUP_MONTH, *ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero("valid_revenue").alias("valid_revenue"),
            F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= per_month)
        .select(
            PICKUP_MONTH,
            "route_rank",
            *ROUTE_COLUMNS,
            "trips",
            "valid_revenue",
            "avg_duration_minutes",
        )
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and cumulative net arrivals since midnight per zone and hour of day."""
    zone_events = explode_rows(
        {
            "location_id": "pu_location_id",
            "hour_of_day": F.hour(PICKUP),
            "arrives": F.lit(False),
        },
        {
            "location_id": "do_location_id",
            "hour_of_day": F.hour(DROPOFF),
            "arrives": F.lit(True),
        },
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        filter_valid(trips)
        .select(zone_events)
        .filter(F.isnotnull("location_id"))
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net_arrivals").over(cumulative_window))
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent trips and the earliest time it was reached.

    Uses a two-level sweep line over changes in the active trip count: first within each minute, then across the
    date's 1,440 minutes, so no task has to sort a full day of trips.
    """
    minute_window = Window.partitionBy("date_day", "minute").orderBy("instant")
    day_window = Window.partitionBy("date_day").orderBy("minute")
    # Negate the level so that the minimum struct is the highest level, with ties broken by earliest timestamp.
    peak = F.min(F.struct((-F.col("level")).alias("negated_level"), "instant")).alias(
        "peak"
    )

    per_minute = (
        _compute_active_trip_deltas(trips)
        .withColumns(
            {
                "date_day": F.to_date("instant"),
                "minute": F.hour("instant") * 60 + F.minute("instant"),
            }
        )
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("date_day", "minute")
        .agg(F.sum("change").alias("change"), peak)
    )
    level_at_start = F.sum("change").over(day_window) - F.col("change")
    return (
        per_minute.select(
            "date_day",
            (level_at_start - F.col("peak.negated_level")).alias("level"),
            "peak.instant",
        )
        .groupBy("date_day")
        .agg(peak)
        .selectExpr(
            "date_day", "-peak.negated_level AS peak_trips", "peak.instant AS peak_at"
        )
        .filter(F.col("peak_trips") > 0)
    )


def _compute_active_trip_deltas(trips: DataFrame) -> DataFrame:
    """Return the net ``change`` in active trips at each ``instant``: +1 per pickup and -1 per dropoff.

    A trip that crosses midnight emits another +1 at midnight, so each date can be summed independently from zero.
    """
    dropoff_day_start = F.to_date(DROPOFF).cast("timestamp_ntz")
    events = explode_rows(
        {"instant": PICKUP, "change": F.lit(1)},
        {"instant": DROPOFF, "change": F.lit(-1)},
        {
            "instant": dropoff_day_start,
            "change": (dropoff_day_start > F.col(PICKUP)).cast("int"),
        },
    )
    return (
        filter_valid(trips)
        .filter(F.col("trip_duration_minutes") <= MAX_PLAUSIBLE_MINUTES)
        .select(events)
        .filter(F.col("change") != 0)
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
    )
