"""End-to-end CLI tests, from an empty lake to published reports."""

import pyarrow.parquet as pq
import pytest

from meterlake import Lake, catalog, cli
from meterlake.schemas import BRONZE_TRIPS, INDICATORS, PAYMENT_LOOKUP, SILVER_TRIPS
from tests.support import column, trip, write_trip_file


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def meterlake(lake, landing, monkeypatch):
    """Run a CLI command on the lake and return its exit code. The landing folder is read from the environment."""
    monkeypatch.setenv("METERLAKE_LANDING", landing.folder)
    return lambda *args: cli.main(
        [*map(str, args), "--lake", lake.root, "--prefix", lake.prefix]
    )


@pytest.fixture
def rows_of(spark, meterlake, tmp_path_factory):
    """Run a CLI command, assert that it succeeds and return its output rows."""

    def run(*args):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        assert meterlake(*args, "--output", output_path) == 0
        return spark.read.parquet(str(output_path)).collect()

    return run


@pytest.fixture(autouse=True)
def landed(landing):
    for month in ("2024-12", "2025-01", "2025-02"):
        write_trip_file(
            landing.path(month),
            [trip(f"{month}-10 10:00"), trip(f"{month}-11 11:00", 20, payment_type=3)],
        )


def test_builds_each_layer_separately(meterlake, rows_of, lake, capsys):
    assert meterlake("bootstrap") == 0
    assert meterlake("bronze", "--from", "2024-12", "--to", "2025-02") == 0
    assert meterlake("silver", "--year", 2025) == 0
    assert meterlake("gold", "--year", 2025, "--month", 2, "--full-refresh") == 0
    assert [
        meterlake(command)
        for command in ("refresh", "check", "quarantine", "sketch", "compact")
    ] == [0] * 5
    assert meterlake("release", "--rate-codes", 1, 99, "--longest-minutes", 720) == 0
    assert column(lake.indicators.read(), "year_month") == [202501, 202502]
    assert all(meterlake("show", name) == 0 for name in catalog.LAKE_SUMMARIES)
    assert "|202502 " in capsys.readouterr().out

    assert meterlake("catch-up") == 0
    assert [row.trips for row in rows_of("report", "top_routes", "--year", 2024)] == [2]


def test_streaming_ingest_feeds_batch_jobs_and_models(meterlake, rows_of, tmp_path):
    meterlake("bootstrap")
    assert meterlake("stream", "bronze_ingest", "--files-per-batch", 2) == 0
    assert meterlake("silver") == 0
    assert (
        meterlake(
            "train", "trip_duration", "--model", tmp_path / "model", "--year", 2024
        )
        == 0
    )
    predictions = rows_of(
        "predict", "trip_duration", "--model", tmp_path / "model", "--year", 2025
    )
    assert [15 <= row.predicted_minutes <= 20 for row in predictions] == [True] * 4
    assert meterlake("forecast", "2025-02") == 0


def test_inspect_reports_on_landed_file_before_load(meterlake, rows_of, landing):
    meterlake("bootstrap")
    meterlake("backfill")
    corrected_rows = [
        trip("2025-02-10 10:00", total_amount=25.0),
        trip("2025-02-12 10:00", vendor_id=11),
    ]
    write_trip_file(landing.path("2025-02"), corrected_rows, passenger_count="double")

    february_args = "--year", 2025, "--month", 2
    assert [row.change for row in rows_of("inspect", "schema_drift_report")] == [
        "retyped"
    ]
    assert len(rows_of("inspect", "profile_raw_columns", *february_args)) == 17
    assert sorted(row.change for row in rows_of("inspect", "redelivery_summary")) == [
        "added",
        "amended",
        "withdrawn",
    ]
    assert sorted(
        row.orphan_value
        for row in rows_of("inspect", "check_relationships", *february_args)
    ) == [11, 20250212]


def test_another_application_can_query_lake_with_sql(meterlake, lake, capsys):
    meterlake("bootstrap")
    meterlake("backfill", "--year", 2025)
    prefix = f"{lake.prefix}reader_"
    statement = f"""
        SELECT concat_ws('/', count(*), any_value(vendor_name)) AS answer
        FROM {prefix}gold.stg_trips JOIN {prefix}gold.dim_vendor USING (vendor_id)
    """
    assert cli.main(["sql", statement, "--lake", lake.root, "--prefix", prefix]) == 0
    assert "4/Curb Mobility, LLC" in capsys.readouterr().out


def test_data_errors_return_exit_code_one(meterlake, rows_of, landing):
    assert meterlake("backfill") == 1
    meterlake("bootstrap")
    assert meterlake("run", "--year", 2025, "--month", 7) == 1
    assert meterlake("run", "--year", 1999) == 1
    assert meterlake("silver", "--year", 2025, "--month", 7) == 1
    write_trip_file(landing.path("2025-03"), [trip(vendor_id=None)])
    assert meterlake("backfill") == 1
    assert [
        row.date_id for row in rows_of("violations", "fct_trips.vendor_id.not_null")
    ] == [20250312]


@pytest.mark.parametrize(
    "arguments",
    [["--month", 3], ["--from", "2025-3"], ["--from", "2025-03", "--to", "2025-01"]],
)
def test_invalid_month_arguments_are_rejected(meterlake, arguments):
    with pytest.raises(SystemExit, match="2"):
        meterlake("silver", *arguments)


def test_spark_conf_is_split_on_first_equals_sign():
    parse = cli.build_parser().parse_args
    assert parse(["check", "--lake", "x", "--conf", "a=b=c", "--conf", "d="]).conf == [
        ("a", "b=c"),
        ("d", ""),
    ]
    with pytest.raises(SystemExit, match="2"):
        parse(["check", "--lake", "x", "--conf", "a"])
