"""Replay an extract through the streaming jobs, landing files in stages and restarting the stream in between."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.columns import sum_columns
from meterlake.jobs import compaction, silver
from meterlake.plans.rehearsal import Sandbox
from meterlake.schemas import TRIP_NATURAL_KEY, PICKUP, PICKUP_MONTH
from meterlake.session import run_concurrently
from meterlake.sources import files
from meterlake.sources.lake import Lake
from meterlake.sources.landing import LandingZone
from meterlake.sources.scratch import materialize
from meterlake.streaming import aggregates, editions, layers
from meterlake.streaming.feed import FileStreamSource, await_queries

StartQueriesFn = Callable[[Lake, FileStreamSource], list[StreamingQuery]]
# Large enough to give each month several part files, so that months are split across micro-batches.
NUM_REPLAY_PARTS = 24


def stream_bronze_ingest(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Stream each complete file into bronze once, with partial downloads also present, and return the table."""
    sandbox = Sandbox(spark, extract_folder)
    _replay_with_restart(
        sandbox,
        layers.start_bronze,
        landing=sandbox.land(
            sandbox.extract.incoming_trips().filter("NOT is_complete")
        ),
    )
    sandbox.lake.bronze.refresh()
    return sandbox.lake.bronze.read()


def stream_silver_labels(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Stream labelled trips into silver and return the table without its audit timestamp."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    _replay_with_restart(sandbox, layers.start_silver)
    sandbox.lake.silver.refresh()
    return sandbox.lake.silver.read().drop("processed_at")


def compact_streamed_months(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Stream trips into silver in micro-batches that split months, compact it, and compare before and after."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    _replay_with_restart(
        sandbox,
        layers.start_silver,
        rows_per_part=math.ceil(sandbox.extract.raw_trips().count() / NUM_REPLAY_PARTS),
    )
    before_df = materialize(compaction.file_report(sandbox.lake))
    before_df = before_df.withColumnsRenamed(
        {name: f"{name}_before" for name in ("files", "bytes", "rows")}
    )
    compaction.run(sandbox.lake)

    after_df = compaction.file_report(sandbox.lake).selectExpr(
        PICKUP_MONTH, "files AS files_after", "rows AS rows_after"
    )
    pickup_range = F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias(
        "last_pickup"
    )
    summary_df = silver.aggregate_quality_by_month(
        sandbox.lake.silver.read(), *sum_columns("valid_revenue"), *pickup_range
    ).drop("total_rows")
    metric_columns = (
        "files_before",
        "bytes_before",
        "files_after",
        "rows_before",
        "rows_after",
    )
    return (
        before_df.join(after_df, PICKUP_MONTH)
        .select(PICKUP_MONTH, *metric_columns)
        .join(summary_df, PICKUP_MONTH)
    )


def stream_trip_keys(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return each trip's natural key, sequence number and surrogate key, from micro-batches that split months."""
    sandbox = Sandbox(spark, extract_folder)
    _replay_with_restart(
        sandbox,
        layers.start_trip_keys,
        rows_per_part=math.ceil(sandbox.extract.raw_trips().count() / NUM_REPLAY_PARTS),
    )
    return (
        sandbox.lake.table(layers.KEYED_TRIPS)
        .read()
        .selectExpr(*TRIP_NATURAL_KEY, "int(dedup_seq) AS dedup_seq", "trip_sk")
    )


def stream_monthly_indicators(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the indicators by vendor and month, updated incrementally in each micro-batch."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    _replay_with_restart(sandbox, aggregates.start_indicators)
    return sandbox.lake.indicators.read()


def stream_zone_hourly_demand(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return hourly pickups, passengers and revenue per zone, aggregated from out-of-order trips."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    _replay_with_restart(sandbox, aggregates.start_zone_demand)
    return sandbox.lake.table(aggregates.ZONE_HOURS).read().drop(PICKUP_MONTH)


def stream_quality_alerts(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the final alerts: one-day sliding windows in which over 20% of a vendor's trips are invalid."""
    sandbox = Sandbox(spark, extract_folder)
    _replay_with_restart(sandbox, aggregates.start_quality_alerts)
    return sandbox.lake.table(aggregates.QUALITY_ALERTS).read()


def stream_late_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return daily counts of on-time records and of those that arrived up to three days late in the next file."""
    sandbox = Sandbox(spark, extract_folder)
    _replay_with_restart(sandbox, aggregates.start_late_trips)
    return sandbox.lake.table(aggregates.DAILY_ARRIVALS).read()


def stream_month_replacement(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Stream the initial versions and then the updates, and return monthly silver and indicator totals."""
    sandbox = Sandbox(spark, extract_folder)
    _, initial, updates = run_concurrently(
        spark,
        sandbox.fill_lookup,
        lambda: sandbox.land(sandbox.extract.raw_trips()),
        lambda: sandbox.land(sandbox.extract.incoming_trips()),
    )
    landing = sandbox.land()
    for version, staging, files_per_batch in (
        (1, initial, None),
        (2, updates, _count_parts_to_midpoint(updates)),
    ):
        files.move(
            spark, staging.folder, editions.get_version_folder(landing, version).folder
        )
        await_queries(
            editions.start_month_replacement(
                sandbox.lake, FileStreamSource(landing, files_per_batch)
            )
        )
    return editions.get_current_versions(sandbox.lake)


def _replay_with_restart(
    sandbox: Sandbox,
    start: StartQueriesFn,
    landing: LandingZone | None = None,
    rows_per_part: int = 0,
) -> None:
    """Stream the first third of the months in one micro-batch, then restart and stream the rest in several."""
    landing = landing or sandbox.land()
    staging = sandbox.land()
    staging.deliver(sandbox.extract.raw_trips(), rows_per_part)

    def land_and_stream(months: list[str], files_per_batch: int | None = None) -> None:
        for month in months:
            files.move(sandbox.spark, staging.path(month), landing.path(month))
        await_queries(start(sandbox.lake, FileStreamSource(landing, files_per_batch)))

    all_months = staging.months()
    land_and_stream(all_months[: math.ceil(len(all_months) / 3)])
    land_and_stream(staging.months(), _count_parts_to_midpoint(staging))


def _count_parts_to_midpoint(staging: LandingZone) -> int | None:
    """Count the part files up to halfway through the middle month, giving a batch size that splits that month."""
    part_counts = [
        files.count_glob_matches(staging.spark, f"{staging.path(month)}/*.parquet")
        for month in staging.months()
    ]
    middle = len(part_counts) // 2
    return (
        sum(part_counts[:middle]) + math.ceil(part_counts[middle] / 2)
        if part_counts
        else None
    )
