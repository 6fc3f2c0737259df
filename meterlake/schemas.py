"""Schemas and constraints for every table in the lake."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FILE_MONTH = "source_year_month"
PICKUP_MONTH = "pickup_year_month"
ROUTE_COLUMNS = ("pu_location_id", "do_location_id")
TRIP_MEASURES = ("total_amount", "trip_distance", "trip_duration_minutes")

TRIP_COLUMNS = {
    "vendor_id": "int",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "rate_code_id": "bigint",
    "store_and_fwd_flag": "string",
    "pu_location_id": "int",
    "do_location_id": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Columns the publisher added later, which older files may lack. All other columns must be present.
OPTIONAL_COLUMNS = ("cbd_congestion_fee",)

# Maps lake column names to the publisher's source column names where they differ.
PUBLISHED_NAMES = {
    "vendor_id": "VendorID",
    "rate_code_id": "RatecodeID",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "airport_fee": "Airport_fee",
}
PUBLISHED_COLUMNS = {
    PUBLISHED_NAMES.get(name, name): dtype for name, dtype in TRIP_COLUMNS.items()
}

# The itemised charges, which should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Identifies a physical ride, regardless of how it was billed.
RIDE_KEY = ("vendor_id", PICKUP, DROPOFF, *ROUTE_COLUMNS)

# Source trips have no ID. Trips that share this natural key are disambiguated by a sequence number.
TRIP_NATURAL_KEY = (
    *RIDE_KEY,
    "payment_type",
    "passenger_count",
    "trip_distance",
    "total_amount",
)

SILVER_COLUMNS = {
    **TRIP_COLUMNS,
    "pickup_date": "date",
    PICKUP_MONTH: "string",
    "trip_duration_minutes": "double",
    "is_valid_payment": "boolean",
    "valid_revenue": "double",
    "is_valid_trip": "boolean",
    "invalid_reason": "string",
    "is_anomaly": "boolean",
    "anomaly_reason": "string",
}

# Silver columns passed through unchanged to the fact table, after its key columns.
FACT_MEASURES = (
    *ROUTE_COLUMNS,
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "valid_revenue",
    "is_valid_trip",
    "invalid_reason",
    "is_anomaly",
    "anomaly_reason",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's layer and name, its ordered columns with SQL types, and the constraints enforced on every write.

    ``required`` columns must be non-null and ``key`` must be unique. A table with a ``month_column`` is partitioned
    by it and overwritten per partition; other tables are fully overwritten.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    month_column: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"


BRONZE_TRIPS = TableSpec(
    "bronze",
    "yellow_tripdata",
    {
        **TRIP_COLUMNS,
        "source_file": "string",
        FILE_MONTH: "string",
        "ingested_at": "timestamp",
    },
    required=("source_file", FILE_MONTH, "ingested_at"),
    month_column=FILE_MONTH,
)
PAYMENT_LOOKUP = TableSpec(
    "bronze",
    "payment_type_reference",
    {
        "payment_type": "bigint",
        "payment_description": "string",
        "is_valid_payment": "boolean",
    },
    required=("payment_type", "payment_description", "is_valid_payment"),
    key=("payment_type",),
)
SILVER_TRIPS = TableSpec(
    "silver",
    "trips",
    {**SILVER_COLUMNS, "processed_at": "timestamp"},
    required=(PICKUP_MONTH, "is_valid_trip", "is_anomaly", "processed_at"),
    month_column=PICKUP_MONTH,
)

# Gold tables have no write constraints; data quality checks validate them after they are published.
DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    {
        "date_id": "int",
        "date_day": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "year_month": "string",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
)
DIM_VENDOR = TableSpec(
    "gold", "dim_vendor", {"vendor_id": "int", "vendor_name": "string"}
)
DIM_PAYMENT_TYPE = TableSpec("gold", "dim_payment_type", PAYMENT_LOOKUP.columns)
FACT_TRIPS = TableSpec(
    "gold",
    "fct_trips",
    {
        "trip_sk": "string",
        "date_id": "int",
        PICKUP_MONTH: "string",
        "vendor_id": "int",
        "payment_type_id": "bigint",
        **{name: SILVER_COLUMNS[name] for name in FACT_MEASURES},
    },
    month_column=PICKUP_MONTH,
)
INDICATORS = TableSpec(
    "gold",
    "mv_monthly_indicators",
    {
        "vendor_id": "int",
        "year_month": "int",
        "total_trips": "bigint",
        "total_valid_revenue": "double",
        "avg_ticket": "double",
        "avg_distance": "double",
    },
)
CHECK_RESULTS = TableSpec(
    "gold",
    "check_results",
    {
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
)

# Tables maintained by the monthly job, in dependency order.
CORE_TABLES = (
    BRONZE_TRIPS,
    PAYMENT_LOOKUP,
    SILVER_TRIPS,
    DIM_DATE,
    DIM_VENDOR,
    DIM_PAYMENT_TYPE,
    FACT_TRIPS,
    INDICATORS,
    CHECK_RESULTS,
)
