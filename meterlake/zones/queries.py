"""Entry points that run the zone analyses on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.extract import Extract
from meterlake.zones import communities, profiles, rank, travel


def zone_flow_rank(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Score zones by weighted PageRank over passenger flows."""
    return rank.flow_ranks(Extract(spark, extract_folder).trips())


def zone_travel_times(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the shortest travel time for each reachable pair of zones, with the direct time if there is one."""
    return travel.quickest_times(Extract(spark, extract_folder).trips())


def zone_communities(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Group zones into communities (service areas) that contain most of their own trips."""
    return communities.service_areas(Extract(spark, extract_folder).trips())


def cluster_zone_profiles(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile."""
    return profiles.rhythm_clusters(Extract(spark, extract_folder).trips())
