"""Tests for the compression and on-disk size of month-partitioned tables."""

import pyarrow.parquet as pq

from meterlake.jobs import bronze, gold, silver
from tests.support import local_path, records, trip


def read_column_chunks(table):
    footers = [
        pq.read_metadata(path)
        for path in local_path(table.location).glob("*/*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def get_codecs(table):
    return {chunk.compression for chunk in read_column_chunks(table)}


def test_surrogate_key_compresses_to_near_sixteen_bytes_per_row(spark, lake):
    row_count = 4_000
    silver.store(
        lake,
        records(spark, [trip(total_amount=float(n)) for n in range(row_count)]),
        ["2025-03"],
    )
    gold.build(lake)
    key_chunks = [
        chunk
        for chunk in read_column_chunks(lake.fact)
        if chunk.path_in_schema == "trip_sk"
    ]
    assert sum(chunk.num_values for chunk in key_chunks) == row_count
    assert sum(chunk.total_compressed_size for chunk in key_chunks) < 22 * row_count


def test_overwritten_archived_and_appended_partitions_use_same_codec(spark, lake):
    month_df = records(spark, [trip()])
    for _ in range(2):
        bronze.overwrite_months(lake, month_df, ["2025-03"])
    lake.bronze.append_once(bronze.with_lineage(month_df), "first")
    assert (
        get_codecs(lake.bronze)
        == get_codecs(lake.table(bronze.REPLACED_VERSIONS))
        == {"ZSTD"}
    )
