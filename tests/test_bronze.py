"""Tests for loading landing zone files into the bronze layer."""

import math
from pathlib import Path

import pytest

from meterlake import Lake, LandingZone
from meterlake.errors import MissingFileError
from meterlake.jobs import bronze
from meterlake.operators.conform import conform_to_schema, normalize_names
from meterlake.plans.ingestion import load_bronze
from meterlake.schemas import BRONZE_TRIPS, TRIP_COLUMNS
from meterlake.streaming.replays import stream_bronze_ingest
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    make_published_table,
    run_sql,
    list_month_files,
    trip,
    write_trip_file,
)


def test_normalize_names_maps_published_names_to_schema_names(spark):
    assert normalize_names(
        spark.createDataFrame(make_published_table([trip()]))
    ).columns == list(TRIP_COLUMNS)


def test_conform_to_schema_adds_drops_and_casts_columns(spark):
    raw_df = make_df(
        spark,
        [(7, math.nan, "", math.nan, "x"), (None, 3.0, " n", 1.5, None)],
        VENDORID="bigint",
        passenger_count="double",
        store_and_fwd_flag="string",
        airport_fee="double",
        note="string",
    )
    conformed_df = conform_to_schema(raw_df)
    assert conformed_df.dtypes == list(TRIP_COLUMNS.items())
    actual_df = conformed_df.selectExpr(
        "vendor_id",
        "passenger_count",
        "store_and_fwd_flag",
        "isnan(airport_fee)",
        "extra",
    )
    assert actual_df.collect() == [
        (7, None, None, True, None),
        (None, 3, " n", False, None),
    ]


def test_lineage_uses_source_file_month_not_pickup_month(lake, landing):
    write_trip_file(
        landing.path("2025-02"),
        [trip("2025-02-10 10:00"), trip("2031-07-01 00:00"), trip(None)],
    )
    bronze.load(lake, landing)
    bronze_df = lake.bronze.read()
    assert bronze_df.dtypes == list(BRONZE_TRIPS.columns.items())
    lineage = bronze_df.selectExpr(
        "source_file", "source_year_month", "now() - ingested_at < INTERVAL 1 HOUR"
    ).collect()
    assert lineage == [("yellow_tripdata_2025-02.parquet", "2025-02", True)] * 3
    assert bronze.count_rows_by_month(lake).collect() == [("2025-02", 3), ("all", 3)]


def test_already_loaded_months_are_skipped_unless_forced(lake, landing):
    for month in ("2025-01", "2025-02"):
        write_trip_file(landing.path(month), [trip(total_amount=1.0)])
    bronze.load(lake, landing)
    january_files = list_month_files(lake.bronze, "2025-01")
    write_trip_file(landing.path("2025-02"), [trip(total_amount=2.0)])
    write_trip_file(landing.path("2025-03"), [trip(total_amount=3.0)])
    # Simulate a partial download, which is not valid Parquet.
    Path(landing.path("2025-04") + ".part").write_bytes(b"PAR1")

    assert bronze.load(lake, landing) == bronze.LoadReport(
        ["2025-03"], [], ["2025-01", "2025-02"], {}
    )
    assert column(lake.bronze.read(), "total_amount") == [1.0, 1.0, 3.0]
    assert bronze.load(lake, landing, ["2025-02"], force=True) == bronze.LoadReport(
        [], ["2025-02"], [], {}
    )
    assert column(lake.bronze.read(), "total_amount") == [1.0, 2.0, 3.0]
    assert list_month_files(lake.bronze, "2025-01") == january_files


def test_missing_file_fails_load_before_any_write(lake, landing):
    write_trip_file(landing.path("2025-01"), [trip()])
    write_trip_file(landing.path("2025-02") + ".part", [trip()])
    with pytest.raises(MissingFileError, match="2025-02"):
        bronze.load(lake, landing, ["2025-01", "2025-02"])
    assert lake.bronze.months() == []


@pytest.mark.parametrize(
    ("name", "kind", "value"),
    [
        ("passenger_count", "double", 1.5),
        ("passenger_count", "double", math.inf),
        ("rate_code_id", "double", 2.0**63),
        ("vendor_id", "bigint", 2**31),
        ("pu_location_id", "bigint", -(2**31) - 1),
        ("fare_amount", "string", "twelve"),
        ("passenger_count", "string", "1.5"),
    ],
)
def test_uncastable_value_rejects_entire_file(lake, landing, name, kind, value):
    castable_row = trip(**{name: "12" if kind == "string" else -(2**31)})
    write_trip_file(landing.path("2025-01"), [castable_row], **{name: kind})
    write_trip_file(
        landing.path("2025-02"), [castable_row, trip(**{name: value})], **{name: kind}
    )
    assert bronze.load(lake, landing) == bronze.LoadReport(
        ["2025-01"], [], [], {"2025-02": {name: 1}}
    )
    assert column(lake.bronze.read(), "source_year_month") == ["2025-01"]


def test_numeric_timestamp_column_is_rejected_unless_all_null(lake, landing):
    for month, dropoff in (("2025-01", None), ("2025-02", 1_738_400_000)):
        write_trip_file(
            landing.path(month),
            [trip(tpep_dropoff_datetime=dropoff)],
            tpep_dropoff_datetime="bigint",
        )
    report = bronze.load(lake, landing)
    assert report == bronze.LoadReport(
        ["2025-01"], [], [], {"2025-02": {"tpep_dropoff_datetime": 1}}
    )


def test_only_optional_columns_may_be_missing(lake, landing):
    write_trip_file(
        landing.path("2025-01"), [trip(total_amount=None)], cbd_congestion_fee=None
    )
    write_trip_file(landing.path("2025-02"), [], total_amount=None, extra=None)
    missing_columns = {"2025-02": ["extra", "total_amount"]}
    assert bronze.load(lake, landing) == bronze.LoadReport(
        ["2025-01"], [], [], {}, missing_columns
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
@pytest.mark.parametrize(
    ("source_zone", "pickup"),
    [("UTC", "2025-03-01 02"), ("America/New_York", "2025-02-28 21")],
)
def test_timezone_aware_timestamps_are_converted_to_source_timezone(
    spark, landing, session_zone, source_zone, pickup
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    lake = Lake.scratch(session)
    write_trip_file(
        landing.path("2025-03"),
        [trip("2025-03-01 02:00")],
        tpep_pickup_datetime="timestamp",
    )
    bronze.load(lake, LandingZone(session, landing.folder, source_zone))
    assert str(lake.bronze.read().first().tpep_pickup_datetime) == f"{pickup}:00:00"


def test_deliver_does_not_overwrite_existing_file(spark, landing):
    df = spark.createDataFrame(
        make_published_table([trip()], source_year_month="string")
    )
    landing.deliver(df)
    with pytest.raises(FileExistsError):
        landing.deliver(df)
    assert landing.months() == ["2025-03"]


@pytest.mark.parametrize("query", [load_bronze, stream_bronze_ingest])
def test_every_row_is_ingested_exactly_once(spark, odd_extract, query):
    actual = query(spark, odd_extract).toArrow()
    lineage_sql = "'yellow_tripdata_' || file_month || '.parquet' AS source_file, file_month AS source_year_month"
    expected = run_sql(
        odd_extract, f"SELECT {', '.join(TRIP_COLUMNS)}, {lineage_sql} FROM records"
    )
    assert_same_rows(actual.drop_columns("ingested_at"), expected)
    assert actual["ingested_at"].null_count == 0
