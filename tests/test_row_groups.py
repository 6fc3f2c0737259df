"""Tests that a month written by one task is split into row groups, bounding write buffers and allowing parallel reads."""

import pyarrow.parquet as pq
import pytest

from meterlake.jobs import bronze
from meterlake.schemas import FILE_MONTH, PUBLISHED_NAMES
from meterlake.sources.tables import ROW_GROUP_OPTION
from meterlake.streaming import aggregates, layers
from meterlake.streaming.feed import FileStreamSource, await_queries
from tests.support import local_path, records, trip

ROW_GROUP_SIZES = [200_000, 10_000]


@pytest.fixture
def month(spark):
    return (
        records(spark, [trip()])
        .crossJoin(spark.range(sum(ROW_GROUP_SIZES)))
        .drop("id")
        .coalesce(1)
    )


def deliver(landing, month_df):
    landing.deliver(
        month_df.withColumnsRenamed({**PUBLISHED_NAMES, FILE_MONTH: "file_month"})
    )


def get_row_group_sizes(folder):
    footers = [
        pq.read_metadata(path) for path in local_path(folder).glob("*/*.parquet")
    ]
    sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    return sorted(sizes, reverse=True)


def test_landing_delivery_writes_multiple_row_groups(landing, month):
    deliver(landing, month)
    assert get_row_group_sizes(landing.folder) == ROW_GROUP_SIZES


def test_overwrite_writes_multiple_row_groups(lake, month):
    bronze.overwrite_months(lake, month, ["2025-03"])
    assert get_row_group_sizes(lake.bronze.location) == ROW_GROUP_SIZES


def test_append_writes_multiple_row_groups(lake, month):
    lake.bronze.append_once(bronze.with_lineage(month), "first")
    assert get_row_group_sizes(lake.bronze.location) == ROW_GROUP_SIZES


def test_bronze_stream_writes_multiple_row_groups(spark, lake, landing, month):
    deliver(landing, month)
    await_queries(layers.start_bronze(lake, FileStreamSource(landing)))
    assert get_row_group_sizes(lake.bronze.location) == ROW_GROUP_SIZES
    assert spark.conf.get(ROW_GROUP_OPTION, None) is None


def test_stream_side_output_writes_multiple_row_groups(lake, landing, month):
    deliver(landing, month.replace("2025-03", "2025-05", FILE_MONTH))
    await_queries(aggregates.start_late_trips(lake, FileStreamSource(landing)))
    assert (
        get_row_group_sizes(lake.table(aggregates.SIDE_OUTPUT_TRIPS).location)
        == ROW_GROUP_SIZES
    )
