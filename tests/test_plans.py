"""Tests for the physical plan properties that let the jobs scale to very large datasets."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from meterlake import Lake, catalog
from meterlake.estimates import samples, sketches
from meterlake.jobs import bronze, gold, silver
from meterlake.operators import combine
from meterlake.operators.compare import find_mismatched_groups
from meterlake.reports import demand
from meterlake.session import run_concurrently
from tests.support import (
    assert_same_rows,
    make_payment_lookup,
    physical_plan,
    records,
    trip,
    write_trip_file,
)

MONTHS = ["2025-01", "2025-02"]
SHUFFLE_PATTERN = r"\bExchange (\w+)"
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|collect_list|Sort .*\n.*Exchange SinglePart"


@pytest.fixture(scope="module")
def built(spark):
    lake = Lake.scratch(spark)
    lake.payment_lookup.overwrite(make_payment_lookup(spark))
    bronze.overwrite_months(
        lake,
        records(spark, [trip(f"{month}-05 10:00") for month in MONTHS * 2]),
        MONTHS,
    )
    silver.build(lake)
    gold.build(lake)
    return lake


@pytest.fixture(autouse=True)
def only_hinted_broadcasts(spark):
    """Disable automatic broadcast joins, which on these tiny tables would hide the plans used for large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test, in order."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return capture_and_write

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


def test_bronze_loads_in_one_write_without_shuffle(lake, landing, written):
    write_trip_file(landing.path("2025-01"), [trip()])
    write_trip_file(landing.path("2025-02"), [trip()], passenger_count="double")
    bronze.load(lake, landing)
    plan, report_plan = written
    assert not re.search(SHUFFLE_PATTERN, plan + report_plan)


def test_single_file_load_avoids_per_row_path_parsing(lake, landing, written):
    write_trip_file(landing.path("2025-01"), [trip()])
    bronze.load(lake, landing)
    assert "substring_index" not in written[0]
    lineage_df = lake.bronze.read().select("source_file", "source_year_month")
    assert lineage_df.collect() == [("yellow_tripdata_2025-01.parquet", "2025-01")]


def test_silver_uses_partition_pruning_and_predicate_pushdown_without_shuffle(
    built, written
):
    silver.build(built, ["2025-02"])
    plan, report_plan = written
    assert "silver.trips" not in report_plan + physical_plan(silver.build_report(built))
    assert not re.search(SHUFFLE_PATTERN, plan)
    assert "BroadcastHashJoin" in plan
    assert re.search(r"PartitionFilters: \[[^]]*source_year_month#\d+ = 2025-02", plan)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-02-01" in plan
    assert "LessThan(tpep_pickup_datetime,2025-03-01" in plan


def test_many_months_use_one_write_without_per_month_observed_metrics(
    spark, lake, written
):
    months = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 8)]
    rows = [
        trip(f"{month}-05 10:00", tip_amount=tip)
        for month in months[1:]
        for tip in (1.0, None)
    ]
    conditions = {"rows": "true", "tipped": "tip_amount > 0"}
    counts = lake.bronze.replace_and_count(
        bronze.with_lineage(records(spark, rows)), months, conditions
    )
    assert [tuple(row.values()) for row in counts] == [
        (months[0], 0, 0),
        *((month, 2, 1) for month in months[1:]),
    ]
    (plan,) = written
    assert "CollectMetrics" not in plan


def test_monthly_fact_load_uses_one_range_shuffle(built, written):
    gold.load_fact(built, ["2025-02"])
    (plan,) = written
    assert re.findall(SHUFFLE_PATTERN, plan) == ["rangepartitioning"]
    assert plan.count("BroadcastHashJoin") == 2
    assert re.search(r"PartitionFilters: \[[^]]*pickup_year_month#\d+ = 2025-02", plan)


def test_each_dimension_reads_one_silver_column(built, written):
    gold.rebuild_dimensions(built)
    read_schemas = re.findall(
        r"silver\.trips.*ReadSchema: struct<(.*)>", "\n".join(written)
    )
    assert sorted(read_schemas) == ["pickup_date:date", "vendor_id:int"]


def test_oversized_lookups_fall_back_to_shuffle_join_with_same_result(
    built, written, monkeypatch
):
    expected = built.fact.read().toArrow()
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", 0)
    silver.build(built)
    gold.load_fact(built)
    assert "Broadcast" not in "".join(written)
    assert_same_rows(built.fact.read(), expected)


def test_stored_lookups_skip_size_probe(built, monkeypatch):
    monkeypatch.setattr(type(built.fact.read()), "offset", None)
    silver.build(built)
    gold.load_fact(built)


def test_audit_sample_shuffles_all_trips_once(built, written):
    written.append(physical_plan(samples.trips_to_audit(built.silver.read())))
    trip_plans = "".join(plan for plan in written if "silver.trips" in plan)
    assert len(re.findall(r"FileScan .*silver\.trips", trip_plans)) == 2
    assert len(re.findall(r"Exchange .*tpep_pickup_datetime", trip_plans)) == 1


def test_preview_scans_once_without_exploding_duplicates(built, written):
    plan = physical_plan(samples.indicator_preview(built.silver.read()))
    assert (written, plan.count("FileScan"), "explode(sequence" in plan) == (
        [],
        1,
        False,
    )


def test_percentile_sketches_are_merged_by_value(built, written):
    assert "silver.trips" not in physical_plan(
        sketches.percentile_estimates(built.silver.read())
    )
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", "".join(written)
    )
    assert re.findall(r"(\w+)#", shuffle_keys) == ["period", "measure", "value"]


def test_top_routes_uses_partial_window_group_limit(built):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        physical_plan(demand.top_routes(built.silver.read())),
    )


def test_table_comparison_shuffles_only_partial_aggregates(built):
    plan = physical_plan(
        find_mismatched_groups(built.fact.read(), built.fact.read(), ["date_id"])
    )
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", plan)) == {
        "date_id"
    }
    assert len(re.findall(r"Exchange .*\n.*HashAggregate.*partial_", plan)) == len(
        re.findall(SHUFFLE_PATTERN, plan)
    )


def test_reports_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    spark, built, written
):
    report_dfs = run_concurrently(
        spark,
        *(partial(report, built, None) for report in catalog.LAKE_REPORTS.values()),
    )
    assert [
        plan
        for plan in [*written, *map(physical_plan, report_dfs)]
        if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ] == []


def test_unscalable_plan_pattern_matches_cross_join_and_unpartitioned_window(spark):
    numbers_df = spark.range(10, numPartitions=2)
    for df in (
        numbers_df.crossJoin(numbers_df),
        numbers_df.selectExpr("rank() OVER (ORDER BY id)"),
    ):
        assert re.search(UNSCALABLE_PLAN_PATTERN, physical_plan(df))
