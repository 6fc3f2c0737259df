"""Silver layer: trips partitioned by month and labelled with validity, anomalies and valid revenue."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DataError
from meterlake.jobs import bronze, compaction
from meterlake.logs import log, log_rows
from meterlake.months import validate_months, create_month_spine, collect_months
from meterlake.operators.combine import with_total_row
from meterlake.operators.constraints import evaluate_constraints
from meterlake.operators.labels import (
    in_file_month,
    filter_to_file_month,
    picked_up_between,
    to_silver,
)
from meterlake.schemas import FILE_MONTH, PICKUP_MONTH, SILVER_TRIPS, TableSpec
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import MonthlyTable, SnapshotTable

# Total, valid and anomalous row counts for each month, as of its latest build.
QUALITY_REPORT = TableSpec(
    "silver",
    "quality_report",
    {
        PICKUP_MONTH: "string",
        "total_rows": "bigint",
        "valid_rows": "bigint",
        "anomaly_rows": "bigint",
    },
)
# Trips from accepted files whose pickup falls outside the file's month.
OUT_OF_MONTH_TRIPS = TableSpec(
    "silver",
    "stray_trips",
    {**SILVER_TRIPS.columns, FILE_MONTH: "string"},
    month_column=FILE_MONTH,
)


def build(lake: Lake, months: Iterable[str] | None = None) -> list[str]:
    """Overwrite ``months`` of silver (default: all loaded into bronze) and return them. Trips are not shuffled.

    A month with no trips in bronze is emptied, which is how a month is withdrawn. The ``QUALITY_REPORT`` counts
    are computed from the written rows.
    """
    months = (
        bronze.list_loaded_months(lake) if months is None else validate_months(months)
    )
    if months:
        trips = _build_silver_trips(lake, lake.bronze.read(months), months)
        conditions = {
            "total_rows": "true",
            "valid_rows": "is_valid_trip",
            "anomaly_rows": "is_anomaly",
        }
        lake.table(QUALITY_REPORT).record_months(
            _get_writable_table(lake).replace_and_count(trips, months, conditions)
        )
    log.info("silver: replaced %s", months)
    return months


def store(lake: Lake, records: DataFrame, months: Iterable[str]) -> None:
    """Label conformed records using the stored payment lookup and overwrite ``months`` with the result."""
    if months := validate_months(months):
        _get_writable_table(lake).replace_and_count(
            _build_silver_trips(lake, records, months), months, {}
        )


def build_report(lake: Lake, months: Iterable[str] | None = None) -> DataFrame:
    """Return the stored ``QUALITY_REPORT`` for ``months`` (default: all) in order, followed by an ``all`` total row."""
    report = lake.table(QUALITY_REPORT).read()
    if months is not None:
        report = report.filter(F.col(PICKUP_MONTH).isin(validate_months(months)))
    return with_total_row(report, PICKUP_MONTH)


def payment_lookup(lake: Lake) -> SnapshotTable:
    """Return the payment lookup table. Raise ``DataError`` if it was never written, as no trip would have revenue."""
    if not lake.payment_lookup.was_written():
        raise DataError(
            f"the lake in {lake.root} has no payment lookup; bootstrap it or import one first"
        )
    return lake.payment_lookup


def validate_and_load(lake: Lake, trips: DataFrame, months: Iterable[str]) -> DataFrame:
    """Validate and load already labelled trips, and return the validation result for each source file.

    A file that satisfies silver's constraints overwrites its own month. Its out-of-month trips are counted in
    ``stray_rows`` and written to ``OUT_OF_MONTH_TRIPS``. A file that violates the constraints is reported and
    skipped without blocking the others.
    """
    months = validate_months(months)
    df = with_processed_at(trips)
    is_out_of_month = ~in_file_month().eqNullSafe(True)
    report = materialize(
        create_month_spine(lake.spark, months, FILE_MONTH)
        .join(
            evaluate_constraints(
                df, SILVER_TRIPS, by=[FILE_MONTH], stray_rows=is_out_of_month
            ),
            FILE_MONTH,
            "left",
        )
        .fillna(
            {
                "offered_rows": 0,
                "null_rows": 0,
                "stray_rows": 0,
                "repeated_keys": 0,
                "accepted": True,
            }
        )
    )
    accepted = collect_months(report.filter("accepted"), FILE_MONTH)
    _get_writable_table(lake).replace_months(
        filter_to_file_month(df.filter(F.col(FILE_MONTH).isin(accepted))), accepted
    )
    lake.table(OUT_OF_MONTH_TRIPS).replace_months(df.filter(is_out_of_month), accepted)
    log_rows(
        "silver: set aside",
        report.filter("accepted AND stray_rows > 0"),
        logging.WARNING,
    )
    if rejected := sorted(set(months) - set(accepted)):
        log.warning(
            "silver: rejected the files of %s, which lack required values", rejected
        )
    return report


def with_processed_at(trips: DataFrame) -> DataFrame:
    """Add the current timestamp as ``processed_at``."""
    return trips.withColumn("processed_at", F.current_timestamp())


def quality_count_columns() -> list[Column]:
    """Return aggregate expressions that count total, valid and anomalous trips."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if("is_valid_trip").alias("valid_rows"),
        F.count_if("is_anomaly").alias("anomaly_rows"),
    ]


def aggregate_quality_by_month(trips: DataFrame, *extras: Column) -> DataFrame:
    """Compute ``quality_count_columns`` and any extra aggregates for each month."""
    return trips.groupBy(PICKUP_MONTH).agg(*quality_count_columns(), *extras)


def quality_summary(trips: DataFrame, *extras: Column) -> DataFrame:
    """Return ``aggregate_quality_by_month`` in month order, followed by an ``all`` row that sums each column."""
    return with_total_row(aggregate_quality_by_month(trips, *extras), PICKUP_MONTH)


def _build_silver_trips(lake: Lake, records: DataFrame, months: list[str]) -> DataFrame:
    lookup = payment_lookup(lake)
    records_in_range = records.filter(picked_up_between(months[0], months[-1]))
    return with_processed_at(
        to_silver(records_in_range, lookup.read(), lookup.row_count())
    )


def _get_writable_table(lake: Lake) -> MonthlyTable:
    compaction.get_pending_compaction(lake).finish()
    return lake.silver
