"""Tests for month-partitioned writes on an externally created SparkSession."""

import re

from pyspark.sql import functions as F

from meterlake import Lake, LandingZone
from meterlake.sources.scratch import materialize
from tests.support import records, trip

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def sorts_before_writing(lake):
    table_name = lake.bronze.name
    return bool(
        re.search(
            r"\bSort \[",
            lake.spark.sql(
                f"EXPLAIN INSERT INTO {table_name} TABLE {table_name}"
            ).first()[0],
        )
    )


def test_lake_writes_partitions_without_sorting(spark):
    assert not sorts_before_writing(Lake.scratch(spark.newSession()))


def test_lake_preserves_existing_concurrent_writer_limit(spark):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, "0")
    assert sorts_before_writing(Lake.scratch(session))


def test_delivery_enables_concurrent_writers_and_handles_more_months_than_limit(
    spark, tmp_path
):
    session = spark.newSession()
    months = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
    trips_df = materialize(
        records(session, [trip(f"{month}-05 10:00") for month in months * 2]).coalesce(
            1
        )
    )
    landing = LandingZone(session, str(tmp_path))
    landing.deliver(trips_df.withColumnRenamed("source_year_month", "file_month"))
    assert 0 < int(session.conf.get(OPEN_FILES_SETTING)) < len(months)
    assert landing.months() == months
    assert session.read.parquet(*map(landing.path, months)).count() == 2 * len(months)


def test_task_with_twelve_months_writes_before_input_is_exhausted(spark, tmp_path):
    num_rows, rows_per_file = 2_400_000, 50_000

    @F.udf("int")
    def count_part_files(is_last_row):
        return len(list(tmp_path.rglob("part-*.parquet"))) if is_last_row else None

    session = spark.newSession()
    year_df = session.range(num_rows, numPartitions=1).select(
        F.format_string("2025-%02d", F.col("id") % 12 + 1).alias("file_month"),
        count_part_files(F.col("id") == num_rows - 1).alias("files"),
    )
    landing = LandingZone(session, str(tmp_path))
    landing.deliver(year_df, rows_per_file)
    # A task that falls back to sorting has opened only each month's first part file when it reads its last row.
    assert (
        session.read.parquet(*map(landing.path, landing.months()))
        .agg(F.max("files"))
        .first()[0]
        > 12
    )
