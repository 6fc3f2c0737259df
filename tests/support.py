"""Test data builders and helpers for comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from meterlake.definitions import get_sql_path, with_common_terms
from meterlake.operators.labels import to_silver
from meterlake.schemas import (
    DROPOFF,
    FILE_MONTH,
    PAYMENT_LOOKUP,
    PICKUP,
    PUBLISHED_NAMES,
    TRIP_COLUMNS,
    to_ddl,
)
from meterlake.sources.tables import Table

EXTRACT_TABLES = (
    "raw_trips",
    "incoming_trips",
    "legacy_trips",
    "payment_codes",
    "payment_code_edits",
)
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_TRIP = {
    "vendor_id": 2,
    "passenger_count": 2,
    "trip_distance": 3.5,
    "rate_code_id": 1,
    "store_and_fwd_flag": "N",
    "pu_location_id": 41,
    "do_location_id": 87,
    "payment_type": 1,
    "fare_amount": 16.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 24.0,
    "congestion_surcharge": 2.25,
    "airport_fee": 0.0,
    "cbd_congestion_fee": 0.25,
}
PAYMENT_CODES = [(1, "Card", True), (2, "Cash", True), (3, "Waived", False)]


def trip(
    at: str | datetime | None = "2025-03-12 08:00",
    minutes: float | None = 15,
    **changes: Any,
) -> dict:
    """Build a trip record. By default it passes every quality rule and its file month is its pickup month."""
    pickup = datetime.fromisoformat(at) if isinstance(at, str) else at
    dropoff = (
        None
        if pickup is None or minutes is None
        else pickup + timedelta(minutes=minutes)
    )
    month = changes.pop("file", None) or (f"{pickup:%Y-%m}" if pickup else "2025-03")
    return {
        **DEFAULT_TRIP,
        PICKUP: pickup,
        DROPOFF: dropoff,
        FILE_MONTH: month,
        **changes,
    }


def make_arrow_table(
    rows: Iterable[Mapping | tuple], columns: Mapping[str, str]
) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], **columns: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def records(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, **TRIP_COLUMNS, source_year_month="string")


def make_payment_lookup(
    spark: SparkSession, rows: Iterable[tuple] = tuple(PAYMENT_CODES)
) -> DataFrame:
    return make_df(spark, rows, **PAYMENT_LOOKUP.columns)


def make_published_table(
    rows: Iterable[Mapping], **type_overrides: str | None
) -> pa.Table:
    """Build a table with the publisher's column names. Keywords add or retype a column, or drop it if None."""
    columns = {
        name: dtype
        for name, dtype in {**TRIP_COLUMNS, **type_overrides}.items()
        if dtype
    }
    name_mapping = {**PUBLISHED_NAMES, FILE_MONTH: "file_month"}
    return make_arrow_table(rows, columns).rename_columns(
        [name_mapping.get(name, name) for name in columns]
    )


def write_trip_file(
    path: str | Path, rows: Iterable[Mapping], **type_overrides: str | None
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_published_table(rows, **type_overrides), path)


def make_silver_trips(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return to_silver(records(spark, rows), make_payment_lookup(spark))


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_month_files(table: Table, month: str) -> set[str]:
    return {path for path in table.read().inputFiles() if f"={month}/" in path}


def column(rows: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return [
        row[0]
        for row in rows.select(name).orderBy(rows[name].asc_nulls_last()).collect()
    ]


def precompute_concurrently(
    request: pytest.FixtureRequest, compute: Callable[[str], Any]
) -> dict[str, Future]:
    """Run ``compute`` concurrently on the ``name`` parameter of each selected test that uses the calling fixture.

    A single query on a small dataset leaves most cores idle. Any exception is raised in the test that reads the result.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compute, name)
            for name in dict.fromkeys(t.callspec.params["name"] for t in tests)
        }


@contextmanager
def stopped_in(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Simulate the application being killed on the given call to a function, and assert the block is interrupted."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def interrupting_wrapper(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise KeyboardInterrupt
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, function, interrupting_wrapper)
        yield


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. Unlike capturing ``explain`` output, this is thread-safe."""
    return rows._jdf.queryExecution().executedPlan().toString()


def run_sql(extract_folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an extract's tables, with the shared SQL definitions in scope."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS FROM read_parquet(?)",
                [f"{extract_folder}/{table}.parquet"],
            )
        return connection.sql(with_common_terms(statement)).to_arrow_table()


def run_reference_sql(query: Callable, extract_folder: str) -> pa.Table:
    """Run a query's reference SQL to get its expected result."""
    return run_sql(extract_folder, get_sql_path(query).read_text(encoding="utf-8"))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance, as summation order can vary."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*(values.to_pylist() for values in sorted_table.columns))


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
