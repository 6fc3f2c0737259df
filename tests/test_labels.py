"""Tests for the validity, anomaly and revenue rules and the month filter, using individual trips."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.functions.rules import Rule
from meterlake.operators.labels import to_silver, with_labels
from meterlake.schemas import DROPOFF, PICKUP, SILVER_COLUMNS
from tests.support import make_payment_lookup, column, records, trip

MISSING_TIMES = "datas de embarque/desembarque ausentes"
TIME_ORDER = "desembarque anterior ao embarque"
NEGATIVE_DISTANCE = "distância negativa"
NEGATIVE_TOTAL = "valor total negativo"
RATE_CODE = "tipo de tarifa fora do dicionário"
LONG_DURATION = "duração acima de 6 horas"
LONG_DISTANCE = "distância acima de 100 milhas"
NO_PASSENGER = "sem passageiro registrado"
ZERO_DISTANCE = "distância zero com tarifa cobrada"

CASES = {
    "ordinary": (trip(), [], []),
    "no pickup": (trip(None), [MISSING_TIMES], []),
    "no dropoff": (trip(minutes=None), [MISSING_TIMES], []),
    "ends a microsecond before it starts": (trip(minutes=-1 / 60e6), [TIME_ORDER], []),
    "ends as it starts": (trip(minutes=0), [], []),
    "negative distance": (trip(trip_distance=-0.01), [NEGATIVE_DISTANCE], []),
    "negative total": (trip(total_amount=-0.01), [NEGATIVE_TOTAL], []),
    "total of minus zero": (trip(total_amount=-0.0), [], []),
    "tariff 0": (trip(rate_code_id=0), [RATE_CODE], []),
    "tariff 6": (trip(rate_code_id=6), [], []),
    "tariff 99": (trip(rate_code_id=99), [RATE_CODE], []),
    "nulls": (
        trip(
            trip_distance=None,
            total_amount=None,
            rate_code_id=None,
            passenger_count=None,
        ),
        [],
        [],
    ),
    "exactly at both limits": (trip(minutes=360, trip_distance=100.0), [], []),
    "over six hours by less than a second": (trip(minutes=360.01), [], []),
    "over six hours by a second": (trip(minutes=360 + 1 / 60), [], [LONG_DURATION]),
    "over a hundred miles": (trip(trip_distance=100.01), [], [LONG_DISTANCE]),
    "distance is not a number": (trip(trip_distance=math.nan), [], [LONG_DISTANCE]),
    "nobody on board": (trip(passenger_count=0), [], [NO_PASSENGER]),
    "negative passengers": (trip(passenger_count=-1), [], []),
    "charged for standing still": (trip(trip_distance=0.0), [], [ZERO_DISTANCE]),
    "stood still for free": (trip(trip_distance=0.0, fare_amount=0.0), [], []),
    "invalid on all counts": (
        trip(minutes=-5, trip_distance=-1.0, total_amount=-1.0, rate_code_id=7),
        [TIME_ORDER, NEGATIVE_DISTANCE, NEGATIVE_TOTAL, RATE_CODE],
        [],
    ),
    "invalid and anomalous": (
        trip(minutes=500, trip_distance=0.0, passenger_count=0, rate_code_id=99),
        [RATE_CODE],
        [LONG_DURATION, NO_PASSENGER, ZERO_DISTANCE],
    ),
}


@pytest.mark.parametrize(("record", "invalid", "anomalous"), CASES.values(), ids=CASES)
def test_with_labels_sets_reasons_and_flags(spark, record, invalid, anomalous):
    row = with_labels(records(spark, [record])).first()
    assert (row.invalid_reason, row.is_valid_trip) == (
        ", ".join(invalid) or None,
        not invalid,
    )
    assert (row.anomaly_reason, row.is_anomaly) == (
        ", ".join(anomalous) or None,
        bool(anomalous),
    )


@pytest.mark.parametrize(
    ("code", "total", "flag", "revenue"),
    [
        (1, 31.0, True, 31.0),
        (2, -31.0, True, -31.0),
        (1, None, True, None),
        (3, 31.0, False, 0.0),
        (0, 31.0, None, 0.0),
        (None, None, None, 0.0),
    ],
)
def test_revenue_validity_depends_only_on_payment_type(
    spark, code, total, flag, revenue
):
    row = to_silver(
        records(spark, [trip(payment_type=code, total_amount=total)]),
        make_payment_lookup(spark),
    ).first()
    assert (row.is_valid_payment, row.valid_revenue) == (flag, revenue)


def test_silver_filters_pickups_to_source_file_month(spark):
    pickups = [
        "2025-01-31 23:59:59.999999",
        "2025-02-01 00:00",
        "2025-02-28 23:59:59.999999",
        "2025-03-01 00:00",
        None,
    ]
    silver_df = to_silver(
        records(spark, [trip(pickup, file="2025-02") for pickup in pickups]),
        make_payment_lookup(spark),
    )
    assert silver_df.dtypes == list(SILVER_COLUMNS.items())
    assert column(silver_df, "pickup_date") == [date(2025, 2, 1), date(2025, 2, 28)]
    assert column(silver_df, "pickup_year_month") == ["2025-02", "2025-02"]


def test_silver_accepts_timezone_aware_timestamps(spark):
    tz_aware_df = records(spark, [trip()]).withColumns(
        {name: F.col(name).cast("timestamp") for name in (PICKUP, DROPOFF)}
    )
    row = to_silver(tz_aware_df, make_payment_lookup(spark)).first()
    assert (row.pickup_date, row.trip_duration_minutes) == (date(2025, 3, 12), 15)


def test_with_labels_accepts_custom_rules(spark):
    rules = [Rule("crowded", "passenger_count > 6", "too many riders")]
    labelled_df = with_labels(
        records(spark, [trip(passenger_count=n) for n in (0, 7, None)]), anomalies=rules
    )
    assert column(labelled_df, "anomaly_reason") == ["too many riders", None, None]
