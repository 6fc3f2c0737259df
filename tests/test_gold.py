"""Tests for the gold star schema, its incremental loads and its data quality checks."""

import pytest

from meterlake.jobs import gold, silver
from tests.support import column, records, list_month_files, trip

JANUARY = "2025-01-04 09:00"
FEBRUARY = "2025-02-03 09:00"


def store_in_silver(lake, rows):
    silver.store(
        lake, records(lake.spark, rows), {row["source_year_month"] for row in rows}
    )


@pytest.fixture
def built(lake):
    store_in_silver(
        lake,
        [trip(JANUARY), trip(JANUARY), trip(FEBRUARY, vendor_id=1, payment_type=0)],
    )
    gold.build(lake, ["2025-02"])
    return lake


def test_incremental_load_leaves_other_months_and_indicators_unchanged(built):
    january_files = list_month_files(built.fact, "2025-01")
    original_keys = column(built.fact.read(), "trip_sk")
    store_in_silver(
        built,
        [
            trip(JANUARY),
            trip(FEBRUARY, vendor_id=1, payment_type=0),
            trip("2025-02-20 09:00", vendor_id=None),
        ],
    )
    gold.rebuild_dimensions(built)
    for _ in range(2):
        gold.load_fact(built, ["2025-02"])

    assert list_month_files(built.fact, "2025-01") == january_files
    assert column(built.fact.read(), "date_id") == [
        20250104,
        20250104,
        20250203,
        20250220,
    ]
    assert set(original_keys) < set(column(built.fact.read(), "trip_sk"))
    assert [row.vendor_id for row in gold.indicator_report(built).collect()] == [1, 2]
    gold.refresh_indicators(built, ["2025-02"])
    assert [row.vendor_id for row in gold.indicator_report(built).collect()] == [
        1,
        2,
        None,
    ]
