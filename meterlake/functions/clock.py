"""Calendar and duration expressions over wall-clock (``timestamp_ntz``) columns.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which
shifts timestamps in a daylight-saving gap. The expressions here avoid them. All arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def is_in_month(time_col: str, month_col: str) -> Column:
    """Return whether a timestamp falls in a ``YYYY-MM`` month, or null if the timestamp is null."""
    return F.expr(
        f"trunc(CAST({time_col} AS date), 'MM') = try_cast({month_col} AS date)"
    )


def format_month(time_col: str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``, e.g. ``2025-07``."""
    date_sql = f"CAST(CAST({time_col} AS date) AS string)"
    return F.expr(f"left({date_sql}, length({date_sql}) - 3)")


def to_month_key(month_col: str) -> Column:
    """Convert a month to an integer key, e.g. ``2025-07`` to ``202507``."""
    return F.expr(f"CAST(replace({month_col}, '-', '') AS int)")


def month_from_key(key_col: str) -> Column:
    """Convert an integer key to a month, e.g. ``202507`` to ``2025-07``."""
    return F.expr(f"format_string('%04d-%02d', {key_col} div 100, {key_col} % 100)")


def to_month_ordinal(month_col: str) -> Column:
    """Convert a ``YYYY-MM`` month to an integer that increases by one each month, including across years."""
    return F.expr(
        f"CAST(left({month_col}, length({month_col}) - 3) AS int) * 12 + CAST(right({month_col}, 2) AS int)"
    )


def to_date_key(date_col: str) -> Column:
    """Convert a date to an integer key, e.g. 15 July 2025 to ``20250715``."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def weekday_name(date_col: str) -> Column:
    """Return the full English name of a date's weekday."""
    return F.lit(list(WEEKDAY_NAMES))[F.weekday(date_col)]


def is_weekend(date_col: str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= WEEKDAY_NAMES.index("Saturday")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.expr(
        f"CAST(CAST({time_col} AS date) AS timestamp_ntz) + INTERVAL 1 HOUR * hour({time_col})"
    )


def to_epoch_micros(time_col: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch, for exact arithmetic."""
    return F.expr(
        f"({time_col} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND"
    )


def from_epoch_micros(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_epoch_micros``."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {micros_col}")


def duration_seconds(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in seconds, after flooring each to a whole second."""
    return F.expr(f"{_epoch_seconds_sql(end_col)} - {_epoch_seconds_sql(start_col)}")


def duration_minutes(start_col: str, end_col: str) -> Column:
    """Return ``duration_seconds`` in minutes. May be fractional or negative, and is null if either input is null."""
    return duration_seconds(start_col, end_col) / 60


def _epoch_seconds_sql(time_col: str) -> str:
    # unix_timestamp truncates towards the epoch, so it rounds up the pre-1970 timestamps a reset clock can produce.
    seconds_sql = f"unix_timestamp({time_col})"
    return f"({seconds_sql} - IF({seconds_sql} <= 0 AND pmod({seconds_sql}, 60) != second({time_col}), 1, 0))"
