"""Entry points that run each report on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.star import compute_vendor_month_indicators
from meterlake.reports import demand, prices, revenue, robust
from meterlake.sources.extract import Extract


def indicator_rollup(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the monthly indicators with subtotals per vendor and per month, and a grand total."""
    return revenue.indicator_rollup(Extract(spark, extract_folder).priced_trips())


def vendor_share_trend(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return each vendor's market share, month-over-month growth and year-to-date revenue."""
    return revenue.vendor_share_trend(
        compute_vendor_month_indicators(Extract(spark, extract_folder).priced_trips())
    )


def explain_ticket_change(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Decompose each vendor's monthly change in average ticket into route price and route mix factors."""
    return prices.ticket_change(Extract(spark, extract_folder).trips())


def daily_indicators(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return trips and revenue for every calendar day, including days without data, with 7-day rolling metrics."""
    return revenue.daily_indicators(Extract(spark, extract_folder).priced_trips())


def payment_mix(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return monthly trip count, billed amount and tip rate per payment type."""
    extract = Extract(spark, extract_folder)
    return revenue.payment_mix(extract.trips(), extract.payment_codes())


def ticket_percentiles(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return exact medians and upper percentiles of ticket and distance per vendor and month."""
    return robust.ticket_percentiles(Extract(spark, extract_folder).trips())


def clipped_mean_distance(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the mean distance per vendor and month after iterative 5-sigma clipping."""
    return robust.clipped_means(Extract(spark, extract_folder).trips())


def weekday_hour_profile(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return demand, average ticket and speed by weekday and hour."""
    return demand.weekday_hour_profile(Extract(spark, extract_folder).trips())


def top_routes(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the ten busiest routes of each month, with their revenue and average duration."""
    return demand.top_routes(Extract(spark, extract_folder).priced_trips())


def zone_net_flow(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return net arrivals per zone and hour of day, showing taxi surpluses and shortages."""
    return demand.zone_net_flow(Extract(spark, extract_folder).trips())


def peak_concurrent_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the daily peak number of concurrent trips, a proxy for the required fleet size."""
    return demand.peak_concurrent_trips(Extract(spark, extract_folder).trips())
