"""Compact the small files that streaming writes leave in silver's monthly partitions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.logs import log
from meterlake.months import validate_months
from meterlake.operators.combine import union_all
from meterlake.schemas import PICKUP, PICKUP_MONTH, SILVER_TRIPS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.pending import PendingChange

TARGET_FILE_BYTES = 128 * 1024 * 1024
_PLANNED_TRIPS = replace(
    SILVER_TRIPS, columns={**SILVER_TRIPS.columns, "planned_files": "int"}
)


def run(
    lake: Lake,
    months: Iterable[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the ``months`` (default: all) that have more files than their size requires, and return them.

    Rows are unchanged, and each new file covers a contiguous time range. The months are staged first, so the next
    compaction or streaming micro-batch can recover from a failure at any point. Stop the stream while this runs.
    """
    lake.silver.refuse_if_logged()
    recovered = get_pending_compaction(lake).finish()
    candidates = (
        lake.silver.months()
        if months is None
        else sorted(set(validate_months(months)) & set(lake.silver.months()))
    )
    target_counts = {}
    for month in candidates:
        file_count, size_bytes = lake.silver.file_figures(month)
        if file_count > math.ceil(size_bytes / target_bytes):
            target_counts[month] = math.ceil(size_bytes / target_bytes)
    if target_counts:
        dfs = (
            lake.silver.read([month]).withColumn("planned_files", F.lit(n))
            for month, n in target_counts.items()
        )
        get_pending_compaction(lake).prepare(union_all(dfs), target_counts)
    compacted = sorted({*recovered, *get_pending_compaction(lake).finish()})
    log.info("silver: compacted %s", compacted)
    return compacted


def get_pending_compaction(lake: Lake) -> PendingChange:
    """Return a handle to any in-progress compaction. Finish it before appending to or overwriting silver."""

    def apply_compaction(df: DataFrame, months: list[str], _token: str) -> None:
        target_counts = dict(df.groupBy(PICKUP_MONTH).max("planned_files").collect())

        def rewrite_month(month: str) -> None:
            lake.silver.rewrite_months(
                _partition_by_time_range(
                    df.filter(F.col(PICKUP_MONTH) == month), target_counts[month]
                ),
                [month],
            )

        # Write each month separately, because Spark runs a union of single-partition inputs as one task.
        run_concurrently(
            lake.spark, *(partial(rewrite_month, month) for month in months)
        )

    return PendingChange(lake, "compaction", _PLANNED_TRIPS, apply_compaction)


def file_report(lake: Lake) -> DataFrame:
    """Return the number of ``files``, ``bytes`` and ``rows`` in each silver month."""
    file_metadata = lake.spark.table(lake.silver.name).select(
        PICKUP_MONTH, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        file_metadata.groupBy(*file_metadata.columns)
        .count()
        .groupBy(PICKUP_MONTH)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def _partition_by_time_range(trips: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition a month's trips by pickup time into ``num_partitions`` partitions."""
    if num_partitions == 1:
        return trips.coalesce(1)
    # The input partition ID only breaks ties: a faulty feed can skew more trips onto one timestamp than fit in a file.
    return trips.withColumn("_part", F.spark_partition_id()).repartitionByRange(
        num_partitions, PICKUP, "_part"
    )
