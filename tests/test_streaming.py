"""Tests for streaming queries across micro-batch boundaries, late data and crash recovery."""

import os
import re

import pytest

from meterlake import Lake
from meterlake.errors import WriterConflictError
from meterlake.jobs import bronze, compaction, silver
from meterlake.operators import numbering
from meterlake.operators.labels import label_trips
from meterlake.operators.star import with_trip_keys
from meterlake.session import get_shuffle_partitions
from meterlake.sources.tables import MonthlyTable
from meterlake.streaming import aggregates, editions, layers
from meterlake.streaming.feed import FileStreamSource, await_queries
from meterlake.streaming.replays import stream_trip_keys
from tests.support import (
    assert_same_rows,
    make_payment_lookup,
    column,
    local_path,
    physical_plan,
    records,
    stopped_in,
    list_month_files,
    trip,
    write_trip_file,
)


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), Lake.scratch(spark).prefix)
    lake.payment_lookup.overwrite(make_payment_lookup(spark))
    return lake


def land_parts(landing, month, *parts):
    """Write a month as a directory of part files, setting mtimes so a stream reads them in the given order."""
    for part_number, rows in enumerate(parts, start=1):
        path = f"{landing.path(month)}/part-{part_number}.parquet"
        write_trip_file(path, rows)
        os.utime(path, (part_number, part_number))


def crash_before_last_commit(lake):
    """Delete each stream's latest checkpoint commit to simulate a crash between the write and the commit.

    File sinks keep their own metadata log. Its latest entry is deleted too, leaving those data files orphaned.
    """
    root = local_path(lake.root)
    for log_dir in (
        *root.glob("*/*_progress/commits"),
        *root.glob("*/*/_spark_metadata"),
    ):
        latest_commit = max(log_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in log_dir.glob(f"*{latest_commit.name}*"):
            path.unlink()


@pytest.mark.parametrize(
    ("start", "spec", "total"),
    [
        (layers.start_bronze, "bronze.yellow_tripdata", "count(*)"),
        (layers.start_silver, "silver.trips", "count(*)"),
        (
            layers.start_trip_keys,
            "gold.keyed_trips",
            "greatest(count(*), max(dedup_seq))",
        ),
        (aggregates.start_indicators, "gold.mv_monthly_indicators", "sum(total_trips)"),
        (aggregates.start_zone_demand, "gold.zone_hourly_demand", "sum(trips)"),
        (aggregates.start_late_trips, "gold.daily_arrivals", "sum(on_time_trips)"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, lake, landing, start, spec, total
):
    land_parts(landing, "2025-03", [trip(), trip()], [trip()])
    source = FileStreamSource(landing, files_per_batch=1)
    await_queries(start(lake, source))
    crash_before_last_commit(lake)

    restarted_lake = Lake(spark, lake.root, f"{lake.prefix}restarted_")
    queries = start(restarted_lake, source)
    await_queries(queries)
    assert queries[0].recentProgress[0].numInputRows > 0
    assert (
        spark.sql(f"SELECT {total} FROM {restarted_lake.prefix}{spec}").first()[0] == 3
    )


def test_silver_stream_reports_quality_metrics_per_batch(lake, landing):
    land_parts(
        landing,
        "2025-03",
        [trip(), trip(None), trip(passenger_count=0)],
        [trip(rate_code_id=99)],
    )
    queries = layers.start_silver(lake, FileStreamSource(landing, files_per_batch=1))
    await_queries(queries)
    assert [
        tuple(batch.observedMetrics["quality"]) for batch in queries[0].recentProgress
    ] == [(2, 2, 1), (1, 0, 0)]


def test_state_store_uses_fewer_partitions_without_changing_session_config(
    spark, lake, landing
):
    write_trip_file(landing.path("2025-03"), [trip()] * 50)
    original_partitions = get_shuffle_partitions(spark)
    queries = aggregates.start_indicators(lake, FileStreamSource(landing))
    await_queries(queries)
    (state,) = queries[0].lastProgress.stateOperators
    assert (state.numShufflePartitions, state.numRowsTotal) == (
        aggregates.STATE_PARTITIONS,
        1,
    )
    assert (
        get_shuffle_partitions(spark)
        == original_partitions
        > aggregates.STATE_PARTITIONS
    )


def test_reads_files_with_old_modification_time(lake, landing):
    write_trip_file(landing.path("2025-04"), [trip("2025-04-01 10:00")])
    await_queries(aggregates.start_indicators(lake, FileStreamSource(landing)))
    land_parts(landing, "2025-03", [trip()])
    await_queries(aggregates.start_indicators(lake, FileStreamSource(landing)))
    assert column(lake.indicators.read(), "year_month") == [202503, 202504]


def test_late_valid_trips_retract_quality_alerts(lake, landing):
    write_trip_file(
        landing.path("2025-03"),
        [trip("2025-03-31 23:00", vendor_id=None, rate_code_id=99)] * 10,
    )
    await_queries(aggregates.start_quality_alerts(lake, FileStreamSource(landing)))
    assert lake.table(aggregates.QUALITY_ALERTS).read().count() == 4

    write_trip_file(
        landing.path("2025-04"), [trip("2025-04-01 01:00", vendor_id=None)] * 40
    )
    await_queries(aggregates.start_quality_alerts(lake, FileStreamSource(landing)))
    alerts = (
        lake.table(aggregates.QUALITY_ALERTS)
        .read()
        .selectExpr("string(window_start)", "trips", "invalid_share")
    )
    assert alerts.collect() == [("2025-03-31 00:00:00", 10, 1.0)]


def test_every_record_is_counted_or_routed_to_side_output(lake, landing):
    write_trip_file(landing.path("2025-02"), [trip("2025-02-26 12:00")])
    pickups = [
        "2025-02-26 00:00",
        "2025-02-25 23:59:59.999999",
        "2025-04-01 00:00",
        None,
    ]
    write_trip_file(landing.path("2025-03"), map(trip, pickups))
    await_queries(
        aggregates.start_late_trips(lake, FileStreamSource(landing, files_per_batch=1))
    )
    assert [
        row[1:] for row in lake.table(aggregates.DAILY_ARRIVALS).read().collect()
    ] == [(1, 1)]
    side_output_df = lake.table(aggregates.SIDE_OUTPUT_TRIPS).read()
    assert (
        column(side_output_df, "source_file") == ["yellow_tripdata_2025-03.parquet"] * 3
    )


def test_month_is_replaced_only_by_complete_higher_version(lake, landing, monkeypatch):
    published_amounts = []
    original_build = editions.silver.build

    def build_spy(*args):
        original_build(*args)
        published_amounts.append(column(lake.silver.read(), "total_amount"))

    monkeypatch.setattr(editions.silver, "build", build_spy)
    source = FileStreamSource(landing, files_per_batch=1)
    for version in (2, 10, 1):
        rows = [trip(total_amount=float(version))]
        land_parts(editions.get_version_folder(landing, version), "2025-03", rows, rows)
        await_queries(editions.start_month_replacement(lake, source))
    assert published_amounts == [[2.0, 2.0], [10.0, 10.0]]

    crash_before_last_commit(lake)
    await_queries(editions.start_month_replacement(lake, source))
    assert editions.get_current_versions(lake).collect() == [
        ("2025-03", 10, 2, 2, 20.0)
    ]


def test_landed_rows_are_aggregated_before_paths_are_parsed(lake, landing, monkeypatch):
    plans = []
    dataframe_cls = type(lake.bronze.read())
    collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(physical_plan(df)) or collect(df),
    )
    land_parts(
        editions.get_version_folder(landing, 1), "2025-03", [trip(), trip()], [trip()]
    )
    await_queries(editions.start_month_replacement(lake, FileStreamSource(landing)))

    (plan,) = [plan for plan in plans if "landed_rows" in plan]
    assert re.search(
        r"Exchange hashpartitioning\(path#", plan.rpartition("substring_index")[2]
    )
    assert editions.get_current_versions(lake).collect() == [("2025-03", 1, 3, 3, 72.0)]


def test_trip_key_batch_prefilters_existing_trips_to_duplicates(
    lake, landing, monkeypatch
):
    match_counts = []
    original_possible_matches = layers.possible_matches

    def possible_matches_spy(*args):
        matches_df = original_possible_matches(*args)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(layers, "possible_matches", possible_matches_spy)
    land_parts(
        landing,
        "2025-03",
        *([trip(minutes=19 * batch + n) for n in range(20)] for batch in range(10)),
    )
    await_queries(
        layers.start_trip_keys(lake, FileStreamSource(landing, files_per_batch=1))
    )
    assert match_counts == [0] + [1] * 9
    assert (
        column(lake.table(layers.KEYED_TRIPS).read(), "dedup_seq")
        == [1] * 191 + [2] * 9
    )


def test_large_trip_key_batch_groups_only_duplicate_trips(
    spark, lake, landing, monkeypatch
):
    first = [
        *(trip(minutes=n) for n in range(50)),
        trip(minutes=0),
        trip(vendor_id=None),
    ]
    second = [
        *(trip(minutes=n) for n in range(49, 100)),
        trip(minutes=0),
        trip(minutes=0),
        trip(vendor_id=None),
    ]
    expected = (
        with_trip_keys(label_trips(records(spark, first + second)))
        .select("dedup_seq", "trip_sk")
        .toArrow()
    )

    group_counts, expand = [], layers.expand_copies
    monkeypatch.setattr(
        layers,
        "expand_copies",
        lambda df, name: group_counts.append(df.count()) or expand(df, name),
    )
    monkeypatch.setattr(numbering, "SIFTED_FROM_ROWS", 0)
    land_parts(landing, "2025-03", first, second)
    await_queries(
        layers.start_trip_keys(lake, FileStreamSource(landing, files_per_batch=1))
    )
    assert group_counts == [1, 3]
    assert_same_rows(
        lake.table(layers.KEYED_TRIPS).read().select("dedup_seq", "trip_sk"), expected
    )


def test_compaction_recovers_from_interruption_and_stream_resumes(lake, landing):
    land_parts(landing, "2025-02", [trip("2025-02-01 10:00")])
    land_parts(landing, "2025-03", [trip()], [trip(), trip(tip_amount=None)])
    source = FileStreamSource(landing, files_per_batch=1)
    await_queries(layers.start_silver(lake, source))
    expected = lake.silver.read().toArrow()
    feb_files = list_month_files(lake.silver, "2025-02")

    with stopped_in(MonthlyTable, "rewrite_months"):
        compaction.run(lake)
    # Simulate a crash after the old files are deleted but before the new ones are moved into place.
    lake.silver.clear_months(["2025-03"])
    assert compaction.run(lake) == ["2025-03"]
    assert_same_rows(lake.silver.read(), expected)
    assert (
        len(list_month_files(lake.silver, "2025-03")),
        list_month_files(lake.silver, "2025-02"),
    ) == (1, feb_files)
    assert compaction.run(lake) == []

    crash_before_last_commit(lake)
    write_trip_file(f"{landing.path('2025-03')}/part-3.parquet", [trip()])
    await_queries(layers.start_silver(lake, source))
    assert lake.silver.read().count() == 5


@pytest.mark.parametrize("files_after", [1, 2])
def test_each_compaction_task_writes_one_file_to_one_partition(
    lake, landing, files_after
):
    months = ["2025-02", "2025-03", "2025-04"]
    for month in months:
        land_parts(
            landing, month, *([trip(f"{month}-0{day} 10:00")] for day in range(1, 5))
        )
    raw_df = landing.records(months).repartitionByRange(12, "tpep_pickup_datetime")
    silver.store(lake, raw_df, months)
    expected = lake.silver.read().toArrow()
    max_bytes = max(lake.silver.file_figures(month)[1] for month in months)

    assert compaction.run(lake, target_bytes=max_bytes // files_after + 1) == months
    assert_same_rows(lake.silver.read(), expected)
    # Each file name identifies the write job and task that produced it.
    file_names = [path.rpartition("/")[2] for path in lake.silver.read().inputFiles()]
    assert len(set(file_names)) == len(file_names) == len(months) * files_after


def test_table_rejects_mixed_streaming_and_batch_writers(spark, lake, landing):
    write_trip_file(landing.path("2025-03"), [trip()])
    await_queries(layers.start_bronze(lake, FileStreamSource(landing)))
    with pytest.raises(WriterConflictError, match="fed by a stream"):
        bronze.load(lake, landing, force=True)

    batch_lake = Lake.scratch(spark)
    bronze.overwrite_months(batch_lake, records(spark, [trip()]), ["2025-03"])
    with pytest.raises(WriterConflictError, match="batch-loaded"):
        layers.start_bronze(batch_lake, FileStreamSource(landing))
