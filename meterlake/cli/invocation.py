"""Command context that builds the objects jobs need from parsed command-line options."""

from __future__ import annotations

import os
from argparse import Namespace
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import DataError
from meterlake.functions.rules import Rule, build_anomaly_rules, build_validity_rules
from meterlake.months import month_range
from meterlake.sources.database import Database
from meterlake.sources.lake import Lake
from meterlake.sources.landing import LandingZone
from meterlake.sources.tables import MonthlyTable

# Read credentials from environment variables so other users cannot see them in the process list.
CREDENTIAL_ENV_VARS = {
    "user": "METERLAKE_JDBC_USER",
    "password": "METERLAKE_JDBC_PASSWORD",
}


@dataclass
class CommandContext:
    """A Spark session and parsed options. Each property requires the command to declare the matching options."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake, self.options.prefix)

    @cached_property
    def landing(self) -> LandingZone:
        return LandingZone(self.spark, self.options.landing, self.options.source_zone)

    @cached_property
    def database(self) -> Database:
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return Database(
            self.spark, self.options.jdbc_url, credentials, self.options.connections
        )

    @cached_property
    def rules(self) -> tuple[tuple[Rule, ...], tuple[Rule, ...]]:
        options = self.options
        return build_validity_rules(options.rate_codes), build_anomaly_rules(
            options.longest_minutes, options.longest_miles
        )

    def months(self, source: LandingZone | MonthlyTable) -> list[str] | None:
        """Return the requested months, or None. ``--year`` alone selects that year's months present in ``source``."""
        options = self.options
        if options.first:
            return month_range(options.first, options.last or options.first)
        if not options.year:
            return None
        if options.month:
            return [f"{options.year:04d}-{options.month:02d}"]
        if available_months := [
            month
            for month in source.months()
            if month.startswith(f"{options.year:04d}-")
        ]:
            return available_months
        raise DataError(f"there is no data for {options.year}")

    def emit(self, df: DataFrame) -> None:
        """Write a result to the ``--output`` folder, or print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=False)
