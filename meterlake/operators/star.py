"""Build the star schema: three dimensions, the trip fact table and the monthly indicators."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.hashing import surrogate_key
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.labels import filter_valid
from meterlake.operators.numbering import with_row_number_mostly_distinct
from meterlake.schemas import (
    FACT_MEASURES,
    FACT_TRIPS,
    TRIP_NATURAL_KEY,
    INDICATORS,
    PICKUP,
    PICKUP_MONTH,
    TRIP_COLUMNS,
)

# Meter vendors listed in the publisher's data dictionary.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
UNKNOWN_VENDOR_NAME = "Unknown vendor"
UNKNOWN_PAYMENT_TYPE = -1
UNKNOWN_PAYMENT_NAME = "Unknown"

# Sort order for numbering trips that share a natural key.
TIE_BREAKERS = ("fare_amount", "tip_amount", "tolls_amount")
INDICATOR_KEY = ("vendor_id", "year_month")


def select_dimension_keys(trips: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column across both valid and invalid trips."""
    return trips.select(column).filter(F.col(column).isNotNull()).distinct()


def build_date_dimension(trips: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed pickup date. The date range may have gaps."""
    return select_dimension_keys(trips, "pickup_date").select(
        clock.to_date_key("pickup_date").alias("date_id"),
        F.col("pickup_date").alias("date_day"),
        F.year("pickup_date").alias("year"),
        F.month("pickup_date").alias("month"),
        F.day("pickup_date").alias("day"),
        clock.format_month("pickup_date").alias("year_month"),
        clock.weekday_name("pickup_date").alias("day_of_week"),
        clock.is_weekend("pickup_date").alias("is_weekend"),
    )


def build_vendor_dimension(trips: DataFrame) -> DataFrame:
    """Build the vendor dimension with one row per observed vendor, excluding null vendor IDs."""
    vendor_map = F.create_map(*map(F.lit, chain.from_iterable(VENDOR_NAMES.items())))
    vendor_name = F.coalesce(
        F.try_element_at(vendor_map, F.col("vendor_id")), F.lit(UNKNOWN_VENDOR_NAME)
    )
    return select_dimension_keys(trips, "vendor_id").withColumn(
        "vendor_name", vendor_name
    )


def build_payment_dimension(lookup: DataFrame) -> DataFrame:
    """Build the payment dimension from the full lookup plus an unknown member for unmatched codes."""
    unknown_member = lookup.sparkSession.sql(
        f"SELECT {UNKNOWN_PAYMENT_TYPE}L, '{UNKNOWN_PAYMENT_NAME}', false"
    )
    return lookup.select(
        "payment_type", "payment_description", "is_valid_payment"
    ).union(unknown_member)


def with_date_key(
    trips: DataFrame, dim_date: DataFrame, max_dim_rows: int | None = None
) -> DataFrame:
    """Add ``date_id``. The inner join drops trips with no matching date, so rebuild the dimension first."""
    # Spark joins faster on an integer key than on a date.
    dates = broadcast_if_small(
        dim_date.selectExpr("unix_date(date_day) AS _day", "date_id"), max_dim_rows
    )
    return trips.join(dates, F.unix_date("pickup_date") == F.col("_day")).drop("_day")


def with_payment_key(
    trips: DataFrame, dim_payment_type: DataFrame, max_dim_rows: int | None = None
) -> DataFrame:
    """Add ``payment_type_id``, falling back to the unknown member for codes missing from the dimension."""
    # The lookup may also contain the unknown member's code. Exclude it so the join cannot duplicate trips.
    known = dim_payment_type.filter(f"payment_type != {UNKNOWN_PAYMENT_TYPE}")
    codes = broadcast_if_small(
        known.selectExpr("payment_type", "payment_type AS payment_type_id"),
        max_dim_rows,
    )
    payment_key = F.coalesce("payment_type_id", F.lit(UNKNOWN_PAYMENT_TYPE))
    return trips.join(codes, "payment_type", "left").withColumn(
        "payment_type_id", payment_key
    )


def trip_surrogate_key() -> Column:
    """Return a trip's surrogate key, derived from its natural key and ``dedup_seq`` (row number within that key)."""
    return surrogate_key(
        {
            **{name: TRIP_COLUMNS[name] for name in TRIP_NATURAL_KEY},
            "dedup_seq": "bigint",
        }
    )


def with_trip_keys(trips: DataFrame, clustered: bool = False) -> DataFrame:
    """Add ``dedup_seq`` and the unique ``trip_sk``. With ``clustered``, shuffled rows are partitioned by time."""
    natural_key = [PICKUP, *(name for name in TRIP_NATURAL_KEY if name != PICKUP)]
    numbered = with_row_number_mostly_distinct(
        trips, natural_key, TIE_BREAKERS, "dedup_seq", clustered
    )
    return numbered.withColumn("trip_sk", trip_surrogate_key())


def build_trip_fact(
    trips: DataFrame,
    dim_date: DataFrame,
    dim_payment_type: DataFrame,
    max_dim_rows: int | None = None,
) -> DataFrame:
    """Build the fact table with one row per trip, including invalid and duplicate trips.

    Rows keep silver's file partitioning or are shuffled by time, so no task writes a small file to every month.
    Pass ``max_dim_rows``, the row count of the larger dimension, to skip the Spark jobs that check dimension sizes.
    """
    projected = trips.select(
        *dict.fromkeys([*TRIP_NATURAL_KEY, "pickup_date", PICKUP_MONTH, *FACT_MEASURES])
    )
    keyed = with_date_key(
        with_trip_keys(projected, clustered=True), dim_date, max_dim_rows
    )
    return with_payment_key(keyed, dim_payment_type, max_dim_rows).selectExpr(
        *FACT_TRIPS.columns
    )


def compute_vendor_month_indicators(trips: DataFrame) -> DataFrame:
    """Compute trip count, valid revenue, average ticket and average distance of valid trips per vendor and month.

    The input can be silver, the fact table or a stream. Anomalous trips and invalid payments are included, so the
    average ticket is not valid revenue divided by trip count.
    """
    return (
        filter_valid(trips)
        .groupBy("vendor_id", PICKUP_MONTH)
        .agg(
            F.count("*").alias("total_trips"),
            F.sum("valid_revenue").alias("total_valid_revenue"),
            F.avg("total_amount").alias("avg_ticket"),
            F.avg("trip_distance").alias("avg_distance"),
        )
        .withColumn("year_month", clock.to_month_key(PICKUP_MONTH))
        .select(*INDICATORS.columns)
    )
