"""Conform source files with varying columns, column names and types to the canonical trip schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from meterlake.functions.clock import from_epoch_micros
from meterlake.schemas import OPTIONAL_COLUMNS, PUBLISHED_NAMES, TRIP_COLUMNS

# Writers that do not support timezone-naive timestamps label the wall-clock time as UTC.
DEFAULT_SOURCE_ZONE = "UTC"
_CANONICAL_NAMES = {
    published.lower(): canonical for canonical, published in PUBLISHED_NAMES.items()
}
_INTEGER_BITS = {"int": 32, "bigint": 64}
_TIME_TYPES = {"date", "timestamp", "timestamp_ntz"}


def declared_name(column: str) -> str:
    """Return the canonical name of a source column, matched case-insensitively."""
    return _CANONICAL_NAMES.get(column.lower(), column.lower())


def get_fields_by_canonical_name(rows: DataFrame) -> dict[str, StructField]:
    """Return the source schema's fields, with their original names and types, keyed by canonical name."""
    return {declared_name(field.name): field for field in rows.schema}


def normalize_names(rows: DataFrame) -> DataFrame:
    """Rename columns to their canonical names without changing any values."""
    return rows.toDF(*map(declared_name, rows.columns))


def find_missing_columns(rows: DataFrame) -> list[str]:
    """Return the sorted canonical names of the required columns that are missing from ``rows``."""
    return sorted(
        TRIP_COLUMNS.keys()
        - get_fields_by_canonical_name(rows).keys()
        - set(OPTIONAL_COLUMNS)
    )


def conform_to_schema(
    rows: DataFrame, keep: Iterable[str] = (), source_zone: str = DEFAULT_SOURCE_ZONE
) -> DataFrame:
    """Return the canonical trip columns in schema order, followed by the columns in ``keep``.

    Missing columns become null and unknown ones are dropped. Empty strings become null, as does NaN in an integer
    column. Timezone-aware timestamps are converted to local time in ``source_zone``, regardless of the session time
    zone. Use ``find_missing_columns`` and ``count_uncastable_values`` first to detect files in which this would
    change or lose data.
    """
    tz_aware_columns = [
        field.name
        for field in retyped_columns(rows).values()
        if isinstance(field.dataType, TimestampType)
    ]
    if tz_aware_columns:
        rows = rows.withColumns(
            {name: _to_local_time(name, source_zone) for name in tz_aware_columns}
        )
    fields = get_fields_by_canonical_name(rows)
    cast_exprs = [
        f"CAST({_null_normalized_sql(fields.get(name), dtype)} AS {dtype}) AS {name}"
        for name, dtype in TRIP_COLUMNS.items()
    ]
    return rows.selectExpr(*cast_exprs, *keep)


def retyped_columns(rows: DataFrame) -> dict[str, StructField]:
    """Return the trip fields whose type in ``rows`` differs from the trip schema, keyed by canonical name."""
    return {
        name: field
        for name, field in get_fields_by_canonical_name(rows).items()
        if name in TRIP_COLUMNS and field.dataType.simpleString() != TRIP_COLUMNS[name]
    }


def count_uncastable_values(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each column with a mismatched type, count the values per group that cannot be cast to the target type."""
    counts = [
        F.count_if(is_uncastable(field)).alias(name)
        for name, field in retyped_columns(rows).items()
    ]
    return rows.groupBy(*by).agg(*counts)


def is_uncastable(field: StructField) -> Column:
    """Return a predicate that is true where a source value cannot be safely cast to its type in the trip schema."""
    target_type = TRIP_COLUMNS[declared_name(field.name)]
    if not _is_convertible(field, target_type):
        return F.isnotnull(f"`{field.name}`")
    value = F.expr(_null_normalized_sql(field, target_type))
    is_castable = value.try_cast(target_type).isNotNull()
    if target_type in _INTEGER_BITS and isinstance(field.dataType, NumericType):
        # Casting silently truncates fractions and clamps the double 2^63 to the maximum bigint.
        is_castable &= (value % 1 == 0) & (
            value < 2.0 ** (_INTEGER_BITS[target_type] - 1)
        )
    return value.isNotNull() & ~is_castable


def _is_convertible(field: StructField, target_type: str) -> bool:
    """Return whether a cast preserves the column's meaning. For example, a numeric timestamp has no known unit."""
    if target_type == "string" or isinstance(field.dataType, StringType):
        return True
    if target_type in _TIME_TYPES:
        return field.dataType.simpleString() in _TIME_TYPES
    return isinstance(field.dataType, NumericType)


def _to_local_time(timestamp_column: str, time_zone: str) -> Column:
    return F.convert_timezone(
        F.lit("UTC"),
        F.lit(time_zone),
        from_epoch_micros(f"unix_micros(`{timestamp_column}`)"),
    )


def _null_normalized_sql(field: StructField | None, target_type: str) -> str:
    """Return a SQL expression for the column that replaces missing-value sentinels with null."""
    if field is None or not _is_convertible(field, target_type):
        return "NULL"
    if isinstance(field.dataType, StringType):
        return f"nullif(`{field.name}`, '')"
    if (
        isinstance(field.dataType, (FloatType, DoubleType))
        and target_type in _INTEGER_BITS
    ):
        return f"nanvl(`{field.name}`, NULL)"
    return f"`{field.name}`"
