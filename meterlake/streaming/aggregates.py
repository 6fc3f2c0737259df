"""Streaming aggregations over incoming trips.

Files arrive months apart, their rows are unordered, and all late data must be counted, so no query sets a watermark.
State is one row per vendor or date and period, so it grows with the time range rather than with trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.clock import truncate_to_hour
from meterlake.functions.columns import sum_or_zero, sum_columns
from meterlake.jobs import bronze, silver
from meterlake.operators import star
from meterlake.operators.combine import upsert
from meterlake.operators.labels import (
    in_file_month,
    label_trips,
    to_silver,
    filter_valid,
)
from meterlake.schemas import BRONZE_TRIPS, FILE_MONTH, PICKUP, PICKUP_MONTH, TableSpec
from meterlake.session import clone_session_with_partition_limit
from meterlake.sources.lake import Lake
from meterlake.sources.tables import SnapshotTable
from meterlake.streaming.feed import FileStreamSource

# Only partial aggregates reach the state store, and each state partition writes a file per batch, so keep this low.
STATE_PARTITIONS = 4

DEMAND_METRICS = {"trips": "bigint", "passengers": "bigint", "valid_revenue": "double"}
ZONE_HOURS = TableSpec(
    "gold",
    "zone_hourly_demand",
    {
        "pu_location_id": "int",
        "hour_start": "timestamp_ntz",
        **DEMAND_METRICS,
        PICKUP_MONTH: "string",
    },
    month_column=PICKUP_MONTH,
)
ZONE_HOUR_BATCHES = TableSpec(
    "silver",
    "zone_hour_batches",
    {**ZONE_HOURS.columns, "batch_id": "bigint"},
    month_column=PICKUP_MONTH,
)
QUALITY_ALERTS = TableSpec(
    "gold",
    "quality_alerts",
    {
        "vendor_id": "int",
        "window_start": "timestamp_ntz",
        "trips": "bigint",
        "invalid_trips": "bigint",
        "invalid_share": "double",
    },
)
DAILY_ARRIVALS = TableSpec(
    "gold",
    "daily_arrivals",
    {"pickup_date": "date", "on_time_trips": "bigint", "late_trips": "bigint"},
)
SIDE_OUTPUT_TRIPS = TableSpec(
    "silver", "set_aside_trips", BRONZE_TRIPS.columns, month_column=FILE_MONTH
)


def start_indicators(lake: Lake, feed: FileStreamSource) -> list[StreamingQuery]:
    """Maintain the indicators per vendor and month, using a snapshot of the payment lookup taken at startup."""
    indicators_df = star.compute_vendor_month_indicators(
        to_silver(_read_stateful_stream(feed), silver.payment_lookup(lake).copy())
    )
    return [_upsert_changes(feed, lake.indicators, indicators_df, star.INDICATOR_KEY)]


def start_quality_alerts(
    lake: Lake, feed: FileStreamSource, min_trips: int = 10, highest_share: float = 0.2
) -> list[StreamingQuery]:
    """Maintain alerts for 24-hour windows, sliding every six hours, where a vendor's invalid trip share is too high.

    An alert is removed when late-arriving valid trips bring the share back to ``highest_share`` or below.
    """
    windowed_df = (
        label_trips(_read_stateful_stream(feed))
        .groupBy("vendor_id", F.window(PICKUP, "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(~F.col("is_valid_trip")).alias("invalid_trips"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "invalid_share": F.col("invalid_trips") / F.col("trips"),
            }
        )
    )
    is_alert = (F.col("trips") >= min_trips) & (F.col("invalid_share") > highest_share)
    return [
        _upsert_changes(
            feed,
            lake.table(QUALITY_ALERTS),
            windowed_df,
            ["vendor_id", "window_start"],
            is_alert,
        )
    ]


def start_late_trips(
    lake: Lake, feed: FileStreamSource, grace_days: int = 3
) -> list[StreamingQuery]:
    """Count records per pickup date, including late arrivals in the next month's file within the grace period.

    Older records, future-dated records and those with a null pickup go in full to a side output table. Lateness is
    measured against the file month rather than a watermark, so results do not depend on micro-batch boundaries.
    """
    records_df = _read_stateful_stream(feed).withColumn(
        "pickup_date", F.to_date(PICKUP)
    )
    days_before_file = F.datediff(F.col(FILE_MONTH).cast("date"), "pickup_date")
    status = F.when(in_file_month(), "on_time").when(
        days_before_file.between(1, grace_days), "late"
    )
    daily_counts_df = (
        records_df.filter(status.isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.count_if(status == "on_time").alias("on_time_trips"),
            F.count_if(status == "late").alias("late_trips"),
        )
    )
    return [
        _upsert_changes(
            feed, lake.table(DAILY_ARRIVALS), daily_counts_df, ["pickup_date"]
        ),
        feed.append_to(
            lake.table(SIDE_OUTPUT_TRIPS),
            bronze.with_lineage(records_df.filter(status.isNull())),
        ),
    ]


def start_zone_demand(lake: Lake, feed: FileStreamSource) -> list[StreamingQuery]:
    """Maintain valid trip counts, passengers and revenue per pickup zone and hour.

    There are too many zone-hour keys to keep in state indefinitely. Each micro-batch's partial aggregates are
    logged instead, and only the affected months are re-aggregated.
    """
    batch_log = lake.table(ZONE_HOUR_BATCHES)
    totals_table = lake.table(ZONE_HOURS)
    group_keys = PICKUP_MONTH, "pu_location_id", "hour_start"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        demand_df = batch_df.groupBy(*group_keys).agg(
            F.count("*").alias("trips"),
            sum_or_zero("passenger_count", where="passenger_count > 0").alias(
                "passengers"
            ),
            sum_or_zero("valid_revenue").alias("valid_revenue"),
        )
        months = batch_log.append(demand_df, batch_id)
        totals_table.replace_months(
            batch_log.read(months)
            .groupBy(*group_keys)
            .agg(*sum_columns(*DEMAND_METRICS)),
            months,
        )

    trips_df = (
        filter_valid(to_silver(feed.records(), silver.payment_lookup(lake).copy()))
        .withColumn("hour_start", truncate_to_hour(PICKUP))
        .select(*group_keys, "passenger_count", "valid_revenue")
    )
    return [feed.maintain(totals_table, trips_df, write_batch)]


def _upsert_changes(
    feed: FileStreamSource,
    table: SnapshotTable,
    agg_df: DataFrame,
    keys: Sequence[str],
    predicate: Column | str = "true",
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregates. They are totals rather than deltas, so replays are idempotent."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.overwrite(upsert(table.read(), updates_df, keys).filter(predicate))

    return feed.maintain(table, table.typed(agg_df), upsert_batch)


def _read_stateful_stream(feed: FileStreamSource) -> DataFrame:
    """Read the stream in a separate session, whose shuffle partition count fixes the number of state partitions."""
    session = clone_session_with_partition_limit(feed.landing.spark, STATE_PARTITIONS)
    return replace(feed, landing=replace(feed.landing, spark=session)).records()
