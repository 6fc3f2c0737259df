"""Column helpers for predicates, sums and reshaping. As in ``DataFrame.where``, strings are parsed as SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(expression: Column | str) -> Column:
    """Parse a SQL expression into a Column, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null; false for empty input."""
    return any_of(map(F.isnull, columns))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Exact even for negative and very large values."""
    value = as_column(value)
    return value - F.pmod(value, step)


def sum_where(value: Column | str, condition: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``; null if there are no non-null values."""
    return F.sum(F.when(as_column(condition), as_column(value)))


def sum_or_zero(value: Column | str, where: Column | str | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``; 0 if there are no non-null values."""
    total = F.sum(as_column(value)) if where is None else sum_where(value, where)
    return F.coalesce(total, F.lit(0))


def deterministic_sum(fraction: Column | str) -> Column:
    """Sum values between -1 and 1, defaulting to 0. Decimal arithmetic makes the result independent of row order."""
    return sum_or_zero(as_column(fraction).cast("decimal(18, 16)")).cast("double")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up pre-aggregated metrics."""
    return [F.sum(name).alias(name) for name in columns]


def explode_rows(*rows: Mapping[str, Column | str]) -> Column:
    """Return a generator for ``select`` that expands each input row into ``rows``, which must share column names.

    Equivalent to a union of several projections, but needs only one scan.
    """
    column_names = list(rows[0])
    structs = [
        F.struct(*(as_column(row[name]).alias(name) for name in column_names))
        for row in rows
    ]
    return F.inline(F.array(*structs))
