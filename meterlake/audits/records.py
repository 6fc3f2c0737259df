"""Row-level audits: rule results for each record, and records that violate star schema constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators import checks
from meterlake.operators.labels import filter_valid, with_labels
from meterlake.schemas import DROPOFF, FILE_MONTH, PICKUP, RIDE_KEY

GOLD_REQUIRED_COLUMNS = (*RIDE_KEY, "payment_type", "total_amount")
NON_NEGATIVE_COLUMNS = (
    "total_amount",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "passenger_count",
)
_RECORD_ID_COLUMNS = (f"{FILE_MONTH} AS file_month", "vendor_id", PICKUP, DROPOFF)


def validity_verdicts(records: DataFrame) -> DataFrame:
    """Return the validity rule inputs and results for every record, including out-of-month records."""
    input_columns = "trip_distance", "total_amount", "rate_code_id"
    return with_labels(records).selectExpr(
        *_RECORD_ID_COLUMNS, *input_columns, "invalid_reason", "is_valid_trip"
    )


def anomaly_verdicts(records: DataFrame) -> DataFrame:
    """Return the anomaly rule inputs and results for every record, including invalid records."""
    input_columns = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "trip_duration_minutes",
    )
    return with_labels(records).selectExpr(
        *_RECORD_ID_COLUMNS, *input_columns, "anomaly_reason", "is_anomaly"
    )


def repeated_rides(records: DataFrame) -> DataFrame:
    """Return duplicate combinations of vendor, timestamps and zones, within or across files."""
    return checks.find_duplicate_values(records, RIDE_KEY)


def incomplete_records(records: DataFrame) -> DataFrame:
    """Return one row per record and null column in ``GOLD_REQUIRED_COLUMNS``."""
    return checks.find_null_values(
        records.selectExpr(f"{FILE_MONTH} AS file_month", *GOLD_REQUIRED_COLUMNS),
        GOLD_REQUIRED_COLUMNS,
    )


def negative_values(trips: DataFrame) -> DataFrame:
    """Return each negative value in ``NON_NEGATIVE_COLUMNS`` among trips labelled as valid."""
    return checks.find_values_below(
        filter_valid(trips),
        NON_NEGATIVE_COLUMNS,
        0,
        keep=["vendor_id", PICKUP, "pu_location_id"],
    )
