"""Tests for detecting and reloading stale months in each layer."""

import pytest

from meterlake.jobs import bronze, catch_up, gold, lookup, silver
from tests.support import (
    make_payment_lookup,
    column,
    records,
    list_month_files,
    trip,
    write_trip_file,
)

JANUARY = "2025-01-04 09:00"
FEBRUARY = "2025-02-03 09:00"


@pytest.fixture
def built(spark, lake):
    rows = [
        trip(JANUARY, payment_type=0, vendor_id=None),
        trip(FEBRUARY),
        trip(FEBRUARY),
    ]
    bronze.overwrite_months(lake, records(spark, rows), ["2025-01", "2025-02"])
    silver.build(lake)
    gold.build(lake)
    return lake


def test_detects_redelivery_that_only_amends_a_duplicate_pair(spark, built):
    january_files = list_month_files(built.silver, "2025-01"), list_month_files(
        built.fact, "2025-01"
    )
    bronze.overwrite_months(
        built, records(spark, [trip(FEBRUARY, total_amount=30.0)] * 2), ["2025-02"]
    )

    assert catch_up.run(built) == catch_up.ReloadedMonths(
        silver=["2025-02"], fact=["2025-02"]
    )
    assert column(built.indicators.read(), "total_valid_revenue") == [0.0, 60.0]
    assert (
        list_month_files(built.silver, "2025-01"),
        list_month_files(built.fact, "2025-01"),
    ) == january_files
    assert catch_up.run(built) == catch_up.ReloadedMonths(silver=[], fact=[])


def test_completes_restatement_interrupted_after_silver(spark, built):
    lookup.upsert_codes(built, make_payment_lookup(spark, [(0, "App", True)]))
    silver.build(built, ["2025-01"])

    assert catch_up.run(built) == catch_up.ReloadedMonths(silver=[], fact=["2025-01"])
    assert column(built.fact.read(), "payment_type_id") == [0, 1, 1]
    assert column(built.indicators.read(), "total_valid_revenue") == [24.0, 48.0]


def test_month_deletion_propagates_from_silver_but_not_from_bronze(built):
    built.bronze.clear_months(["2025-01"])
    assert catch_up.find_stale_silver_months(built) == []

    built.silver.clear_months(["2025-01"])
    assert catch_up.run(built) == catch_up.ReloadedMonths(silver=[], fact=["2025-01"])
    assert built.fact.months() == ["2025-02"]
    assert column(built.indicators.read(), "year_month") == [202502]


def test_month_replaced_by_empty_file_is_cleared_and_not_reloaded(built, landing):
    write_trip_file(landing.path("2025-01"), [])
    bronze.load(built, landing, force=True)
    assert bronze.load(built, landing).skipped == ["2025-01"]
    assert catch_up.run(built) == catch_up.ReloadedMonths(
        silver=["2025-01"], fact=["2025-01"]
    )
    assert built.silver.months() == built.fact.months() == ["2025-02"]
