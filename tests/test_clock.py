"""Tests for wall-clock timestamp expressions and month arithmetic."""

from datetime import date, datetime, timedelta

import pytest

from meterlake import months
from meterlake.functions import clock
from tests.support import make_df

TIMES = [
    datetime(2025, 3, 9, 2, 30, 0, 250_000),
    datetime(2025, 11, 2, 1, 30),
    datetime(2011, 12, 30, 12),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(9999, 6, 5, 4, 3, 2, 1),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_expressions_use_wall_clock_time_in_any_session_timezone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    offset = timedelta(hours=2, microseconds=600_000)
    times_df = make_df(
        session,
        [(time, time + offset) for time in TIMES],
        t="timestamp_ntz",
        u="timestamp_ntz",
    )
    result_df = times_df.withColumn("micros", clock.to_epoch_micros("t")).select(
        "micros",
        clock.from_epoch_micros("micros").cast("string"),
        clock.truncate_to_hour("t").cast("string"),
        clock.format_month("t"),
        clock.to_date_key("t"),
        clock.weekday_name("t"),
        clock.is_weekend("t"),
        clock.duration_seconds("t", "u"),
    )
    for time, (micros, round_tripped, hour, *rest) in zip(
        TIMES, result_df.collect(), strict=True
    ):
        assert micros == (time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert datetime.fromisoformat(round_tripped) == time
        assert hour == f"{time:%Y-%m-%d %H}:00:00"
        seconds = (
            (time + offset).replace(microsecond=0) - time.replace(microsecond=0)
        ).total_seconds()
        assert rest == [
            f"{time:%Y-%m}",
            int(f"{time:%Y%m%d}"),
            f"{time:%A}",
            time.weekday() >= 5,
            seconds,
        ]


def test_month_ranges_cross_year_boundary():
    assert months.month_range("2024-11", "2025-02") == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert months.last_complete_month(date(2025, 1, 31)) == "2024-12"
    with pytest.raises(ValueError, match="backwards"):
        months.month_range("2025-02", "2025-01")


@pytest.mark.parametrize(
    "text", ["2025-13", "2025-1", "202501", "2025-01' OR true", None]
)
def test_invalid_months_are_rejected(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        months.validate_months([text])
