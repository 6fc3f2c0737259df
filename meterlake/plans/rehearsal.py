"""Shared setup for dry runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import bronze, gold, silver
from meterlake.months import collect_months
from meterlake.session import run_concurrently
from meterlake.sources.extract import Extract
from meterlake.sources.lake import Lake
from meterlake.sources.landing import LandingZone
from meterlake.sources.scratch import new_scratch_path


class Sandbox:
    """An extract and an empty scratch lake that can be populated from it up to any layer."""

    def __init__(self, spark: SparkSession, extract_folder: str):
        self.spark = spark
        self.extract = Extract(spark, extract_folder)
        self.lake = Lake.scratch(spark)

    @cached_property
    def raw_months(self) -> list[str]:
        """The months that have an original raw file."""
        return collect_months(self.extract.raw_trips(), "file_month")

    @cached_property
    def incoming_months(self) -> list[str]:
        """The months that have a completed incoming file."""
        return collect_months(self.extract.finished_incoming_trips(), "file_month")

    def land(self, *tables: DataFrame) -> LandingZone:
        """Write the trip tables as monthly files to a new landing zone, preserving each table's schema."""
        landing = LandingZone(self.spark, new_scratch_path(self.spark, "landing"))
        run_concurrently(
            self.spark, *(partial(landing.deliver, table) for table in tables)
        )
        return landing

    def land_both_layouts(self) -> LandingZone:
        """Land files with the legacy and current schemas, preferring the current one for months present in both."""
        legacy = self.extract.legacy_trips()
        return self.land(
            legacy.filter(~legacy.file_month.isin(self.raw_months)),
            self.extract.raw_trips(),
        )

    def land_later_files_during(self, setup_fn: Callable[[], None]) -> LandingZone:
        """Land all incoming files, including incomplete ones, while a ``fill_*`` method populates the lake."""
        _, landing = run_concurrently(
            self.spark, setup_fn, lambda: self.land(self.extract.incoming_trips())
        )
        return landing

    def fill_lookup(self) -> None:
        """Overwrite the payment lookup with the extract's payment codes."""
        self.lake.payment_lookup.overwrite(self.extract.payment_codes())

    def fill_bronze(self) -> None:
        """Load the original data for every month into bronze."""
        bronze.overwrite_months(self.lake, self.extract.records(), self.raw_months)

    def fill_silver(self) -> None:
        """Write the payment lookup and load the original data for every month into silver."""
        _, months = run_concurrently(
            self.spark, self.fill_lookup, lambda: self.raw_months
        )
        silver.store(self.lake, self.extract.records(), months)

    def fill_fact(self) -> None:
        """Populate silver, then build the dimensions and the fact table from it."""
        self.fill_silver()
        gold.rebuild_dimensions(self.lake)
        gold.load_fact(self.lake)

    def fill_gold(self) -> None:
        """Populate silver, then build the full gold layer from it."""
        self.fill_silver()
        gold.build(self.lake)

    def fill_all_layers(self) -> None:
        """Populate bronze, silver and gold with the original data."""
        run_concurrently(self.spark, self.fill_bronze, self.fill_gold)

    def update_silver(self) -> None:
        """Load every completed incoming file into silver."""
        silver.store(self.lake, self.extract.incoming_records(), self.incoming_months)
