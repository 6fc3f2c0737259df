"""Tests for seeding and editing the payment lookup, and for restating revenue afterwards."""

import pytest

from meterlake import Lake
from meterlake.errors import DataError
from meterlake.jobs import bootstrap, bronze, gold, lookup, restate, silver
from meterlake.schemas import PAYMENT_LOOKUP
from tests.support import (
    make_payment_lookup,
    column,
    make_df,
    records,
    list_month_files,
    trip,
)


def test_reinitializing_lake_preserves_trips_and_custom_codes(spark):
    lake = Lake.scratch(spark)
    bootstrap.initialize_lake(lake)
    assert spark.catalog.databaseExists(f"{lake.prefix}gold")
    assert spark.table(f"{lake.prefix}silver.trips").isEmpty()

    bronze.overwrite_months(lake, records(spark, [trip()]), ["2025-03"])
    lookup.upsert_codes(
        lake, make_payment_lookup(spark, [(1, "Renamed", False), (9, "Added", True)])
    )
    bootstrap.initialize_lake(lake)
    assert sorted(lake.payment_lookup.read().collect()) == [
        *bootstrap.STANDARD_PAYMENT_TYPES,
        (9, "Added", True),
    ]
    assert lake.bronze.read().count() == 1


def test_apply_edits_keeps_latest_accepted_edit_and_is_idempotent(spark, lake):
    edit_rows = [
        (10, 3, "", True),
        (9, 3, "earlier", False),
        (11, 3, "rejected", False),
        (11, 8, None, True),
    ]
    edits_df = make_df(spark, edit_rows, batch_id="bigint", **PAYMENT_LOOKUP.columns)
    for _ in range(2):
        result_df = lookup.apply_edits(lake, edits_df)
        assert column(result_df.filter("NOT accepted"), "batch_id") == [11]
        assert sorted(lake.payment_lookup.read().collect()) == [
            (1, "Card", True),
            (2, "Cash", True),
            (3, "", True),
        ]


def test_restate_rewrites_only_partitions_with_changed_codes(spark, lake):
    trips = [
        trip("2025-01-05 10:00"),
        trip(payment_type=0),
        trip(payment_type=2, total_amount=10.0),
    ]
    bronze.overwrite_months(lake, records(spark, trips), ["2025-01", "2025-03"])
    silver.build(lake)
    gold.build(lake)
    january_files = list_month_files(lake.silver, "2025-01"), list_month_files(
        lake.fact, "2025-01"
    )

    lookup.upsert_codes(
        lake,
        make_payment_lookup(
            spark, [(0, "App", True), (1, "Card, renamed", True), (2, "Cash", False)]
        ),
    )
    assert sorted(restate.run(lake).collect()) == [
        (2, 202501, 1, 0, 0, 24.0, 24.0),
        (2, 202503, 2, 1, 1, 10.0, 24.0),
    ]
    assert column(lake.fact.read(), "payment_type_id") == [0, 1, 2]
    assert (
        list_month_files(lake.silver, "2025-01"),
        list_month_files(lake.fact, "2025-01"),
    ) == january_files


def test_restate_raises_and_preserves_silver_when_bronze_month_is_missing(spark, lake):
    silver.store(lake, records(spark, [trip()]), ["2025-03"])
    lookup.upsert_codes(lake, make_payment_lookup(spark, [(1, "Card", False)]))
    with pytest.raises(DataError, match="2025-03"):
        restate.run(lake)
    assert column(lake.silver.read(), "valid_revenue") == [24.0]


def test_silver_store_raises_without_payment_lookup(spark):
    with pytest.raises(DataError, match="no payment lookup"):
        silver.store(Lake.scratch(spark), records(spark, [trip()]), ["2025-03"])
