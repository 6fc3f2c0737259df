"""Streaming ingestion of monthly files, where a corrected version overwrites its month.

Versions of a file share the same name, so they land in the subfolders ``edition-1``, ``edition-2`` and so on. A
stream only sees rows, so an empty version cannot delete a month; that is left to the batch job.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.columns import any_of
from meterlake.jobs import bronze, gold, reconcile, silver
from meterlake.logs import log
from meterlake.operators.combine import union_all
from meterlake.operators.conform import conform_to_schema, find_missing_columns
from meterlake.schemas import (
    FILE_MONTH,
    PUBLISHED_COLUMNS,
    TRIP_COLUMNS,
    TableSpec,
    to_ddl,
)
from meterlake.sources import files
from meterlake.sources.lake import Lake
from meterlake.sources.landing import FILE_PATH, LandingZone, with_file_month
from meterlake.streaming.feed import FileStreamSource

VERSION_PREFIX = "edition-"
DELIVERED_VERSIONS = TableSpec(
    "bronze",
    "delivered_editions",
    {**TRIP_COLUMNS, "edition": "int", FILE_MONTH: "string", "batch_id": "bigint"},
    month_column=FILE_MONTH,
)


def get_version_folder(landing: LandingZone, version: int | str) -> LandingZone:
    """Return the landing zone subfolder for the given version."""
    return replace(landing, folder=f"{landing.folder}/{VERSION_PREFIX}{version}")


def start_month_replacement(lake: Lake, feed: FileStreamSource) -> list[StreamingQuery]:
    """Start a stream that keeps every layer at the latest version of each month.

    Incoming rows are first staged in bronze. A month is overwritten only once a version is fully ingested, so a
    micro-batch that splits a delivery never publishes a partial month. Older versions that arrive late, and
    versions missing a required column, overwrite nothing.
    """
    staging_table = lake.table(DELIVERED_VERSIONS)
    feed = replace(feed, landing=get_version_folder(feed.landing, "[0-9]*"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = staging_table.append(batch_df, batch_id)
        if months and (
            completed := _find_completed_versions(
                staging_table.read(months), feed.landing, months, batch_id
            )
        ):
            is_current = any_of(
                (F.col(FILE_MONTH) == month) & (F.col("edition") == version)
                for month, version in completed.items()
            )
            bronze.overwrite_months(
                lake,
                staging_table.read(completed).filter(is_current),
                completed,
                editions=completed,
            )
            silver.build(lake, completed)
            gold.build(lake, completed)

    return [
        feed.maintain(
            staging_table,
            conform_to_schema(_with_version(feed.scan()), keep=[FILE_MONTH, "edition"]),
            write_batch,
        )
    ]


def get_current_versions(lake: Lake) -> DataFrame:
    """Return the published version of each delivered month, with its silver row count and indicator totals."""
    staging_table = lake.table(DELIVERED_VERSIONS)
    versions_df = (
        lake.table(bronze.LOADED_FILES)
        .read()
        .select(F.col(FILE_MONTH).alias("year_month"), "edition")
    )
    metric_names = ["silver_rows", "indicator_trips", "indicator_revenue"]
    return versions_df.join(
        reconcile.monthly_figures(lake, metric_names, expected=staging_table.months()),
        "year_month",
    )


def _with_version(df: DataFrame, path_column: str = FILE_PATH) -> DataFrame:
    after_prefix = F.substring_index(path_column, f"/{VERSION_PREFIX}", -1)
    return df.withColumn("edition", F.substring_index(after_prefix, "/", 1).cast("int"))


def _find_completed_versions(
    staged_df: DataFrame, landing: LandingZone, months: list[str], batch_id: int
) -> dict[str, int]:
    """Map each month to its latest complete version, if this batch completed that version.

    A version is complete when its staged row count equals the row count of its landed file.
    """
    paths = [
        path
        for month in months
        for path in files.glob_paths(landing.spark, landing.path(month))
    ]
    paths = [path for path in paths if _has_required_columns(landing, path)]
    if not paths:
        return {}
    source_df = landing.spark.read.schema(to_ddl(PUBLISHED_COLUMNS)).parquet(*paths)
    # Aggregate by part file first, so that each path is parsed once instead of once per row.
    part_counts_df = (
        source_df.select(F.col(FILE_PATH).alias("path"))
        .groupBy("path")
        .agg(F.count("*").alias("part_rows"))
    )
    landed_df = _with_version(with_file_month(part_counts_df, "path"), "path").drop(
        "path"
    )
    latest_df = (
        union_all([staged_df, landed_df])
        .groupBy(FILE_MONTH, "edition")
        .agg(
            F.count("batch_id").alias("received_rows"),
            F.sum("part_rows").alias("landed_rows"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter("received_rows = landed_rows")
        .groupBy(FILE_MONTH)
        .agg(F.max("edition"), F.max_by("last_batch", "edition"))
    )
    return {
        month: version
        for month, version, last_batch_id in latest_df.collect()
        if last_batch_id == batch_id
    }


def _has_required_columns(landing: LandingZone, path: str) -> bool:
    if missing_columns := find_missing_columns(landing.spark.read.parquet(path)):
        log.warning("refused, because %s lacks %s", path, ", ".join(missing_columns))
    return not missing_columns
