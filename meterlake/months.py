"""Helpers for ``YYYY-MM`` months, the granularity at which trips are delivered, loaded and overwritten."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
MAX_DISTINCT_MONTHS = 10_000 * 12


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the sorted distinct months, raising ``ValueError`` if any is not in ``YYYY-MM`` format."""
    distinct_months = set(months)
    for month in distinct_months:
        if not re.fullmatch(MONTH_PATTERN, str(month)):
            raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    return sorted(distinct_months)


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return every month from ``start_month`` to ``end_month``, inclusive."""
    validate_months([start_month, end_month])
    if end_month < start_month:
        raise ValueError(f"the range {start_month} to {end_month} runs backwards")
    return [
        _ordinal_to_month(ordinal)
        for ordinal in range(
            _month_to_ordinal(start_month), _month_to_ordinal(end_month) + 1
        )
    ]


def next_month(month: str) -> str:
    """Return the month after ``month``."""
    return _ordinal_to_month(_month_to_ordinal(month) + 1)


def last_complete_month(as_of_date: date) -> str:
    """Return the latest month that ended before ``as_of_date``."""
    return _ordinal_to_month(_month_to_ordinal(as_of_date.isoformat()) - 1)


def collect_months(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct months to the driver. The result size is bounded regardless of row count."""
    # Take one more than the number of possible months, so a truncated result always fails validation.
    month_rows = df.select(column).distinct().take(MAX_DISTINCT_MONTHS + 1)
    return validate_months(row[0] for row in month_rows)


def create_month_spine(
    spark: SparkSession, months: Iterable[str], column: str
) -> DataFrame:
    """Create a DataFrame with one row per month, so that reports can include months with no data."""
    return spark.tvf.explode(F.lit(validate_months(months)).cast("array<string>")).toDF(
        column
    )


def _month_to_ordinal(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:7]) - 1


def _ordinal_to_month(ordinal: int) -> str:
    return f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}"
