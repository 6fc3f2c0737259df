"""From conformed records to silver trips. No step shuffles, and all of them also work on a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import duration_minutes, is_in_month
from meterlake.functions.money import valid_revenue
from meterlake.functions.rules import (
    ANOMALY_RULES,
    VALIDITY_RULES,
    Rule,
    any_rule_violated,
    violation_reasons,
)
from meterlake.months import validate_months, next_month
from meterlake.operators.combine import broadcast_if_small
from meterlake.schemas import DROPOFF, FILE_MONTH, PICKUP, PICKUP_MONTH, SILVER_COLUMNS


def in_file_month() -> Column:
    """Whether a record's pickup lies in the month of the file that it came in; null without a pickup."""
    return is_in_month(PICKUP, FILE_MONTH)


def picked_up_between(first_month: str, last_month: str) -> Column:
    """Whether the pickup lies in a span of months, as plain bounds that a Parquet scan can skip data by."""
    validate_months([first_month, last_month])
    return F.expr(
        f"{PICKUP} >= TIMESTAMP_NTZ '{first_month}-01' AND {PICKUP} < TIMESTAMP_NTZ '{next_month(last_month)}-01'"
    )


def with_labels(
    records: DataFrame,
    validity: Sequence[Rule] = VALIDITY_RULES,
    anomalies: Sequence[Rule] = ANOMALY_RULES,
) -> DataFrame:
    """Add the pickup date, the duration and both labels to every record. It can be invalid and anomalous."""
    timed = records.withColumns(
        {
            "pickup_date": F.to_date(PICKUP),
            "trip_duration_minutes": duration_minutes(PICKUP, DROPOFF),
        }
    )
    return timed.withColumns(
        {
            "is_valid_trip": ~any_rule_violated(validity),
            "invalid_reason": violation_reasons(validity),
            "is_anomaly": any_rule_violated(anomalies),
            "anomaly_reason": violation_reasons(anomalies),
        }
    )


def filter_to_file_month(records: DataFrame) -> DataFrame:
    """The records whose pickup lies in their file's month, with that as their pickup month.

    A record in another month's file is left out, not moved: a month then depends on its own file alone, and
    reloading it can change no other.
    """
    return records.filter(in_file_month()).withColumn(PICKUP_MONTH, F.col(FILE_MONTH))


def label_trips(records: DataFrame) -> DataFrame:
    """Label the records that are ``in_own_month``."""
    return with_labels(filter_to_file_month(records))


def with_payment_flag(
    rows: DataFrame, lookup: DataFrame, lookup_rows: int | None = None
) -> DataFrame:
    """Add ``is_valid_payment`` from the lookup; it is null for a code that is null or not listed.

    Pass ``lookup_rows``, if that number is known, to save the job that probes the lookup's size.
    """
    flags = broadcast_if_small(
        lookup.select("payment_type", "is_valid_payment"), lookup_rows
    )
    return rows.join(flags, "payment_type", "left")


def with_revenue(
    trips: DataFrame, lookup: DataFrame, lookup_rows: int | None = None
) -> DataFrame:
    """Add the payment flag and ``valid_revenue``, which depends on the payment and not on the trip's validity."""
    return with_payment_flag(trips, lookup, lookup_rows).withColumn(
        "valid_revenue", valid_revenue()
    )


def to_silver(
    records: DataFrame, lookup: DataFrame, lookup_rows: int | None = None
) -> DataFrame:
    """One row with the silver columns for each record whose pickup lies in its file's month."""
    return with_revenue(label_trips(records), lookup, lookup_rows).selectExpr(
        *SILVER_COLUMNS
    )


def filter_valid(trips: DataFrame) -> DataFrame:
    """The valid trips, anomalous or not."""
    return trips.filter("is_valid_trip")


def filter_unflagged(trips: DataFrame) -> DataFrame:
    """The trips on which no rule fires."""
    return trips.filter("is_valid_trip AND NOT is_anomaly")


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """The trips whose pickup and dropoff zones are both known."""
    return trips.filter("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
