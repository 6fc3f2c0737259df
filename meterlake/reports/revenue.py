"""Reports that extend the monthly indicators: subtotals, trends, daily metrics and payment mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import to_month_key
from meterlake.functions.columns import sum_or_zero, sum_where, sum_columns
from meterlake.operators.labels import filter_valid
from meterlake.operators.star import UNKNOWN_PAYMENT_NAME, UNKNOWN_PAYMENT_TYPE
from meterlake.schemas import PICKUP_MONTH
from meterlake.sources.scratch import materialize

MOVING_WINDOW_DAYS = 7
# Aggregation levels of the vendor/month cube, indexed by grouping ID.
GRAINS = ("vendor_month", "vendor", "month", "total")


def indicator_rollup(trips: DataFrame) -> DataFrame:
    """Compute the indicators per vendor and month, per vendor, per month and overall, labelled by ``grain``.

    Trips are aggregated once, at the finest grain. Subtotals roll up sums and counts, so averages stay trip-weighted.
    """
    subtotals = (
        filter_valid(trips)
        .groupBy("vendor_id", PICKUP_MONTH)
        .agg(*_additive_aggregates())
        .withColumn("year_month", to_month_key(PICKUP_MONTH))
        .cube("vendor_id", "year_month")
        .agg(
            F.lit(list(GRAINS))[F.grouping_id().cast("int")].alias("grain"),
            F.sum("trips").alias("total_trips"),
            F.sum("revenue").alias("total_valid_revenue"),
            F.try_divide(F.sum("billed"), F.sum("tickets")).alias("avg_ticket"),
            F.try_divide(F.sum("miles"), F.sum("distances")).alias("avg_distance"),
        )
    )
    return subtotals.select(
        "grain", *(name for name in subtotals.columns if name != "grain")
    )


def vendor_share_trend(indicators: DataFrame) -> DataFrame:
    """Compute each vendor's monthly trip share and rank, month-over-month growth and year-to-date revenue."""
    trips = F.col("total_trips")
    year = F.floor(F.col("year_month") / 100)
    month_window = Window.partitionBy("year_month")
    lag_window = (
        Window.partitionBy("vendor_id")
        .orderBy(year * 12 + F.col("year_month") % 100)
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("vendor_id", year).orderBy("year_month")
    return indicators.select(
        "vendor_id",
        "year_month",
        trips,
        (trips / F.sum(trips).over(month_window)).alias("trip_share"),
        F.rank().over(month_window.orderBy(trips.desc())).alias("trip_rank"),
        (trips / F.sum(trips).over(lag_window)).alias("growth_ratio"),
        F.coalesce(F.sum("total_valid_revenue").over(ytd_window), F.lit(0)).alias(
            "revenue_to_date"
        ),
    )


def daily_indicators(trips: DataFrame) -> DataFrame:
    """Compute trips, revenue and average ticket for every date in the pickup range, with 7-day rolling metrics."""
    daily = materialize(
        filter_valid(trips).groupBy("pickup_date").agg(*_additive_aggregates())
    )
    calendar = daily.select(
        F.explode(F.sequence(F.min("pickup_date"), F.max("pickup_date"))).alias(
            "date_day"
        )
    )
    # Explode each day to the dates whose rolling window includes it, avoiding an unpartitioned window function.
    window_end_dates = F.sequence(
        "pickup_date", F.date_add("pickup_date", MOVING_WINDOW_DAYS - 1)
    )
    is_same_day = "pickup_date = date_day"
    return (
        calendar.join(
            daily.withColumn("date_day", F.explode(window_end_dates)),
            "date_day",
            "left",
        )
        .groupBy("date_day")
        .agg(
            sum_or_zero("trips", where=is_same_day).alias("total_trips"),
            sum_or_zero("revenue", where=is_same_day).alias("total_valid_revenue"),
            F.try_divide(
                sum_where("billed", is_same_day), sum_where("tickets", is_same_day)
            ).alias("avg_ticket"),
            sum_or_zero("trips").alias("trips_7d"),
            F.try_divide(F.sum("billed"), F.sum("tickets")).alias("avg_ticket_7d"),
        )
    )


def payment_mix(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute monthly trips, billed amount and tip rate per payment type. Unmatched codes map to the unknown member.

    Trips are pre-aggregated by payment code, so only a few rows are joined to the lookup and its descriptions.
    """
    is_tip_eligible = "fare_amount > 0 AND tip_amount >= 0"
    per_code = (
        filter_valid(trips)
        .groupBy(PICKUP_MONTH, "payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("billed_total"),
            sum_where("tip_amount", is_tip_eligible).alias("tips"),
            sum_where("fare_amount", is_tip_eligible).alias("fares"),
        )
    )
    is_unknown = F.isnull("payment_description") | (
        F.col("payment_type") == UNKNOWN_PAYMENT_TYPE
    )
    payment_cols = {
        "payment_type_id": F.when(is_unknown, UNKNOWN_PAYMENT_TYPE).otherwise(
            F.col("payment_type")
        ),
        "payment_description": F.when(is_unknown, UNKNOWN_PAYMENT_NAME).otherwise(
            F.col("payment_description")
        ),
    }
    return (
        per_code.join(lookup, "payment_type", "left")
        .withColumns(payment_cols)
        .groupBy(PICKUP_MONTH, *payment_cols)
        .agg(*sum_columns("trips", "billed_total", "tips", "fares"))
        .select(
            PICKUP_MONTH,
            *payment_cols,
            "trips",
            (
                F.col("trips") / F.sum("trips").over(Window.partitionBy(PICKUP_MONTH))
            ).alias("trip_share"),
            "billed_total",
            (F.col("tips") / F.col("fares")).alias("tip_rate"),
        )
    )


def _additive_aggregates() -> list[Column]:
    """Return the sums and counts needed to derive the indicators at any coarser grain."""
    return [
        F.count("*").alias("trips"),
        F.sum("valid_revenue").alias("revenue"),
        F.sum("total_amount").alias("billed"),
        F.count("total_amount").alias("tickets"),
        F.sum("trip_distance").alias("miles"),
        F.count("trip_distance").alias("distances"),
    ]
