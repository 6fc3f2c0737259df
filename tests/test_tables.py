"""Tests for safe table overwrites and for reopening a lake from its root directory."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake import Lake
from meterlake.errors import ConstraintError
from meterlake.schemas import TableSpec
from tests.support import (
    PAYMENT_CODES,
    make_payment_lookup,
    make_df,
    local_path,
    list_month_files,
)

READINGS_SPEC = TableSpec(
    "silver",
    "readings",
    {"month": "string", "value": "int"},
    required=("month", "value"),
    month_column="month",
)
BATCHES_SPEC = TableSpec(
    "silver",
    "batches",
    {**READINGS_SPEC.columns, "batch_id": "bigint"},
    month_column="month",
)
EXISTING_ROWS = [("2025-01", 1), ("2025-02", 2)]


def make_readings_df(spark, rows):
    return make_df(spark, rows, **READINGS_SPEC.columns)


def reopen_lake(lake):
    """Open the same root directory under a new catalog prefix, simulating a separate application."""
    return Lake(lake.spark, lake.root, f"{lake.prefix}again_")


@pytest.fixture
def table(spark):
    table = Lake.scratch(spark).table(READINGS_SPEC)
    table.replace_months(make_readings_df(spark, EXISTING_ROWS), ["2025-01", "2025-02"])
    return table


def test_replace_months_overwrites_only_specified_partitions(spark, table):
    january_files = list_month_files(table, "2025-01")
    table.replace_months(
        make_readings_df(spark, [("2025-02", 20), ("2025-02", 20), ("2025-01", 99)]),
        ["2025-02"],
    )
    assert sorted(table.read().collect()) == [
        ("2025-01", 1),
        ("2025-02", 20),
        ("2025-02", 20),
    ]
    assert list_month_files(table, "2025-01") == january_files


def test_emptied_partition_stays_dropped_after_reopening_lake(spark, lake):
    lake.table(READINGS_SPEC).replace_months(
        make_readings_df(spark, EXISTING_ROWS), ["2025-01", "2025-02"]
    )
    lake.table(READINGS_SPEC).replace_months(
        make_readings_df(spark, []), ["2025-02", "2025-07"]
    )
    for table in (lake.table(READINGS_SPEC), reopen_lake(lake).table(READINGS_SPEC)):
        assert table.read().collect() == [("2025-01", 1)]
        assert table.months() == ["2025-01"]


@pytest.mark.parametrize("row", [("2025-02", None), (None, 5)])
def test_not_null_violation_leaves_table_unchanged(spark, table, row):
    with pytest.raises(ConstraintError, match="1 rows lack"):
        table.replace_months(
            make_readings_df(spark, [("2025-02", 20), row]), ["2025-02"]
        )
    assert sorted(table.read().collect()) == EXISTING_ROWS


def test_failure_during_write_leaves_table_unchanged(spark, table):
    value_expr = "coalesce(IF(id = 99, raise_error('lost'), id), 0)"
    failing_df = spark.range(100).selectExpr(
        "'2025-02' AS month", f"{value_expr} AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.replace_months(failing_df, ["2025-02"])
    assert sorted(table.read().collect()) == EXISTING_ROWS


def test_recreate_drops_unspecified_partitions(spark, table):
    table.recreate(make_readings_df(spark, [("2025-03", 3)]), ["2025-03"])
    table.replace_months(make_readings_df(spark, [("2025-04", 4)]), ["2025-04"])
    assert sorted(table.read().collect()) == [("2025-03", 3), ("2025-04", 4)]


def test_append_is_idempotent_per_batch_id(spark, lake):
    batch_table = lake.table(BATCHES_SPEC)
    for batch_id in (0, 1, 1):
        assert batch_table.append(make_readings_df(spark, EXISTING_ROWS), batch_id) == [
            "2025-01",
            "2025-02",
        ]
    assert sorted(batch_table.read(["2025-02"]).collect()) == [
        ("2025-02", 2, 0),
        ("2025-02", 2, 1),
    ]


def test_overwrite_rejects_duplicate_keys(spark, lake):
    with pytest.raises(ConstraintError, match="1 keys are repeated"):
        lake.payment_lookup.overwrite(
            make_payment_lookup(spark, [(1, "a", True), (1, "a", True)])
        )
    assert sorted(lake.payment_lookup.read().collect()) == PAYMENT_CODES


def test_failed_overwrite_preserves_current_snapshot(spark, lake):
    lake.dim_vendor.overwrite(
        make_df(spark, [(1, "first")], vendor_id="int", vendor_name="string")
    )
    failing_df = spark.range(9).selectExpr(
        "id AS vendor_id", "IF(id = 8, raise_error('lost'), 'x') AS vendor_name"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        lake.dim_vendor.overwrite(failing_df)
    assert (
        lake.dim_vendor.read().collect()
        == reopen_lake(lake).dim_vendor.read().collect()
        == [(1, "first")]
    )


def test_overwrite_can_read_from_same_table_and_expires_old_snapshots(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "the lake's folder"), prefix="derived_")
    lake.dim_vendor.overwrite(
        make_df(spark, [(0, "counter")], vendor_id="int", vendor_name="string")
    )
    for _ in range(11):
        lake.dim_vendor.overwrite(
            lake.dim_vendor.read().withColumn("vendor_id", F.expr("vendor_id + 1"))
        )
    assert reopen_lake(lake).dim_vendor.read().collect() == [(11, "counter")]
    assert len(list(local_path(lake.dim_vendor.location).iterdir())) == 3


def test_lake_accepts_relative_root_path(spark, tmp_path):
    lake = Lake(spark, os.path.relpath(tmp_path / "lake"), prefix="relative_")
    lake.table(READINGS_SPEC).replace_months(
        make_readings_df(spark, EXISTING_ROWS), ["2025-01"]
    )
    lake.payment_lookup.overwrite(make_payment_lookup(spark))
    assert (tmp_path / "lake/silver/readings/month=2025-01").is_dir()
    assert sorted(lake.payment_lookup.read().collect()) == PAYMENT_CODES
