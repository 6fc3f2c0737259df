"""Dry runs for ingesting files from the landing zone into bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.jobs import bronze
from meterlake.logs import log_rows
from meterlake.plans.rehearsal import Sandbox
from meterlake.schemas import FILE_MONTH
from meterlake.sources.scratch import materialize


def load_bronze(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Load every monthly file, reload the earliest and return bronze. The reload creates no duplicates."""
    sandbox = Sandbox(spark, extract_folder)
    landing = sandbox.land(sandbox.extract.raw_trips())
    report = bronze.load(sandbox.lake, landing)
    bronze.load(sandbox.lake, landing, report.added[:1], force=True)
    log_rows("bronze", bronze.count_rows_by_month(sandbox.lake))
    return sandbox.lake.bronze.read()


def load_drifted_files(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Load files with the legacy and current schemas into one table, and return it without ``ingested_at``."""
    sandbox = Sandbox(spark, extract_folder)
    bronze.load(sandbox.lake, sandbox.land_both_layouts())
    return sandbox.lake.bronze.read().drop("ingested_at")


def ingest_new_files(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Ingest only the completed incoming files missing from bronze, and report the action for each file in bronze.

    The load runs twice; the second run is a no-op.
    """
    sandbox = Sandbox(spark, extract_folder)
    landing = sandbox.land_later_files_during(sandbox.fill_bronze)
    report = bronze.load(sandbox.lake, landing)
    bronze.load(sandbox.lake, landing)
    action = _action_column(loaded=report.added, skipped=report.skipped)
    return bronze.compute_file_totals(sandbox.lake).select(
        "source_file", FILE_MONTH, action, "row_count", "billed_total"
    )


def force_reload_bronze(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Force-load the completed incoming files and compare monthly row counts before and after."""
    sandbox = Sandbox(spark, extract_folder)
    landing = sandbox.land_later_files_during(sandbox.fill_bronze)
    before = materialize(
        bronze.compute_file_totals(sandbox.lake).selectExpr(
            FILE_MONTH, "row_count AS rows_before"
        )
    )
    report = bronze.load(sandbox.lake, landing, force=True)
    comparison = bronze.compute_file_totals(sandbox.lake).join(
        before, FILE_MONTH, "left"
    )
    return comparison.select(
        FILE_MONTH,
        _action_column(replaced=report.replaced, added=report.added),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        "billed_total",
    )


def _action_column(**months_by_action: list[str]) -> Column:
    cases = [
        F.when(F.col(FILE_MONTH).isin(months), action)
        for action, months in months_by_action.items()
    ]
    return F.coalesce(*cases, F.lit("untouched")).alias("action")
