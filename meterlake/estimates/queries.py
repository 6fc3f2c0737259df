"""Queries that compute the estimates from the tables of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.estimates import samples, sketches
from meterlake.sources.extract import Extract
from meterlake.sources.lake import Lake


def approx_trip_percentiles(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Estimate percentiles of total amount, distance and duration, for reviewing the anomaly thresholds."""
    return sketches.percentile_estimates(Extract(spark, extract_folder).trips())


def approx_distinct_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Estimate distinct trips and routes per month and overall by storing and merging HyperLogLog sketches."""
    lake = Lake.scratch(spark)
    sketches.store_distinct_sketches(lake, Extract(spark, extract_folder).trips())
    return sketches.distinct_estimates(lake)


def approx_frequent_routes(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of valid trips with a known route."""
    return sketches.frequent_routes(Extract(spark, extract_folder).trips())


def audit_sample(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return a reproducible 1% sample for manual audit, stratified by vendor, month and validity."""
    return samples.trips_to_audit(Extract(spark, extract_folder).trips())


def sampled_indicators(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Estimate monthly trip count, revenue and mean total amount from a 10% sample."""
    return samples.indicator_preview(Extract(spark, extract_folder).priced_trips())
