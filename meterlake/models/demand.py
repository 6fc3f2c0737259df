"""Forecast daily pickups per zone.

The forecast is the product of the citywide average for the weekday, the zone's share of all trips, and the zone's
day-of-week seasonality factor. Days with no trips at all are treated as missing data rather than zero demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.months import validate_months
from meterlake.operators.labels import filter_valid
from meterlake.sources.scratch import materialize

# Weights decay slowly: at a one-month horizon, a zone's long-run level predicts better than its last few weeks.
HALF_LIFE_DAYS = 180
# Smoothing prior: zone and citywide seasonality have equal weight at this many expected trips on a weekday.
PRIOR_TRIPS = 50
# Cap daily counts at this multiple of the zone's median so that bursts of duplicates do not inflate demand.
DAILY_TRIPS_CAP_FACTOR = 10


def forecast_month(trips_df: DataFrame, month: str) -> DataFrame:
    """Forecast each zone's daily pickups in ``month`` from earlier trips, and return them with the actual counts."""
    validate_months([month])
    month_start = F.lit(month).cast("date")
    daily_df = materialize(
        filter_valid(trips_df)
        .filter(F.isnotnull("pu_location_id"))
        .groupBy("pu_location_id", F.col("pickup_date").alias("date_day"))
        .agg(F.count("*").alias("trips"))
    )
    dates = F.filter(
        F.sequence(month_start, F.last_day(month_start)),
        lambda day: F.weekday(day) == F.col("weekday"),
    )
    return (
        _forecast_by_weekday(daily_df, month_start)
        .withColumn("date_day", F.explode(dates))
        .join(daily_df, ["pu_location_id", "date_day"], "left")
        .select(
            "pu_location_id",
            "date_day",
            F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            "forecast_trips",
        )
    )


def _forecast_by_weekday(daily_df: DataFrame, month_start: Column) -> DataFrame:
    """Compute ``forecast_trips`` per zone and ``weekday``, using only days before ``month_start``."""
    zone_window = Window.partitionBy("pu_location_id")
    recency_weight = F.pow(0.5, F.datediff(month_start, "date_day") / HALF_LIFE_DAYS)
    capped_trips = F.least(
        "trips", DAILY_TRIPS_CAP_FACTOR * F.median("trips").over(zone_window)
    )
    history_df = daily_df.filter(F.col("date_day") < month_start).withColumns(
        {
            "weekday": F.weekday("date_day"),
            "recency": recency_weight,
            "trips": recency_weight * capped_trips,
        }
    )
    city_totals_df = (
        history_df.groupBy("date_day", "weekday", "recency")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("weekday")
        .agg(F.sum("trips").alias("city_trips"), F.sum("recency").alias("days"))
    )
    zone_totals_df = history_df.groupBy("pu_location_id", "weekday").agg(
        F.sum("trips").alias("zone_trips")
    )
    zone_weekday_grid_df = (
        zone_totals_df.select("pu_location_id")
        .distinct()
        .withColumn("weekday", F.explode(F.lit(list(range(7)))))
        .join(zone_totals_df, ["pu_location_id", "weekday"], "left")
        .join(city_totals_df, "weekday", "left")
        .fillna(0)
    )

    zone_total, city_total, total_days = (
        F.sum(name).over(zone_window) for name in ("zone_trips", "city_trips", "days")
    )
    city_rate = F.coalesce(F.try_divide("city_trips", "days"), city_total / total_days)
    zone_share = zone_total / city_total
    weekday_factor = (F.col("zone_trips") + PRIOR_TRIPS) / (
        F.col("city_trips") * zone_share + PRIOR_TRIPS
    )
    return zone_weekday_grid_df.select(
        "pu_location_id",
        "weekday",
        (city_rate * zone_share * weekday_factor).alias("forecast_trips"),
    )
