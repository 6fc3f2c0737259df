"""Dry runs for pipelines that span all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.jobs import (
    bootstrap,
    bronze,
    catch_up,
    gold,
    monthly,
    reconcile,
    roll_back,
    silver,
)
from meterlake.plans.rehearsal import Sandbox
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake


def backfill_all_layers(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Backfill an empty lake from all monthly files in one run, and return reconciliation metrics across layers."""
    sandbox = Sandbox(spark, extract_folder)
    bootstrap.create_layers(sandbox.lake)
    _, landing = run_concurrently(
        spark, sandbox.fill_lookup, lambda: sandbox.land(sandbox.extract.raw_trips())
    )
    months = landing.months()
    monthly.run(sandbox.lake, landing, months)
    return reconcile.monthly_figures(sandbox.lake, expected=months)


def run_month(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Run the monthly job for each completed incoming file, rerun the earliest and return the indicators."""
    sandbox = Sandbox(spark, extract_folder)
    landing = sandbox.land_later_files_during(sandbox.fill_all_layers)
    months = landing.months()
    for month in months + months[:1]:
        monthly.run(sandbox.lake, landing, [month])
    return gold.indicator_report(sandbox.lake)


def roll_back_month(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Process the completed incoming files, roll back the earliest and latest, and return per-layer metrics."""
    sandbox = Sandbox(spark, extract_folder)
    landing = sandbox.land_later_files_during(sandbox.fill_all_layers)
    months = landing.months()
    monthly.run(sandbox.lake, landing, months)

    rolled_back = months[:1] + months[-1:]
    restored = roll_back.run(sandbox.lake, rolled_back)
    month = F.col("year_month")
    action = (
        F.when(month.isin(restored), "restored")
        .when(month.isin(rolled_back), "removed")
        .otherwise("untouched")
    )
    metrics = reconcile.monthly_figures(
        sandbox.lake, expected=sandbox.raw_months + months
    )
    return metrics.select(month, action.alias("action"), *reconcile.USUAL_FIGURES)


def layer_counts(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Count rows per layer and month when bronze has all incoming files, silver the earliest and the fact none."""
    return reconcile.rows_per_layer(_build_stale_lake(spark, extract_folder))


def catch_up_layers(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Reload stale months in layers that lag behind bronze, and return reload flags and metrics per month."""
    lake = _build_stale_lake(spark, extract_folder)
    reloaded = catch_up.run(lake)
    month = F.col("year_month")
    return reconcile.monthly_figures(lake).select(
        month,
        month.isin(reloaded.silver).alias("silver_reloaded"),
        month.isin(reloaded.fact).alias("fact_reloaded"),
        *reconcile.USUAL_FIGURES,
    )


def _build_stale_lake(spark: SparkSession, extract_folder: str) -> Lake:
    sandbox = Sandbox(spark, extract_folder)
    landing = sandbox.land_later_files_during(sandbox.fill_all_layers)
    bronze.load(sandbox.lake, landing, force=True)
    silver.build(sandbox.lake, landing.months()[:1])
    return sandbox.lake
