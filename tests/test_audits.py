"""Tests for the audits, using inputs small enough to verify by hand."""

import math
from datetime import date, datetime, timedelta

import pytest

from meterlake.audits import (
    deliveries,
    distributions,
    layouts,
    queries,
    redeliveries,
    reversals,
    vendors,
)
from tests.support import records, make_silver_trips, trip, write_trip_file


def test_schema_drift_detects_missing_extra_and_retyped_columns(spark, landing):
    rows = [
        trip(passenger_count=count, note=note)
        for count, note in ((1.0, "x"), (1.5, None), (math.nan, None))
    ]
    write_trip_file(
        landing.path("2024-12"),
        rows,
        passenger_count="double",
        extra=None,
        note="string",
    )
    write_trip_file(landing.path("2025-01"), [trip()])
    assert sorted(
        layouts.detect_schema_drift(
            spark, landing.read_by_layout(landing.months())
        ).collect()
    ) == [
        ("2024-12", "extra", "missing", None, 3, 0, 0),
        ("2024-12", "note", "extra", "note string", 3, 1, 0),
        ("2024-12", "passenger_count", "retyped", "passenger_count double", 3, 3, 1),
    ]
    assert (
        layouts.detect_schema_drift(
            spark, landing.read_by_layout(["2025-01"])
        ).collect()
        == []
    )


def test_schema_drift_report_predicts_rejected_files(spark, odd_extract, small_extract):
    uncastable_df = queries.schema_drift_report(spark, odd_extract).filter(
        "unfit_values > 0"
    )
    assert sorted(row[:2] for row in uncastable_df.collect()) == [
        ("2024-09", "vendor_id"),
        ("2024-11", "passenger_count"),
    ]
    respelled_df = queries.schema_drift_report(spark, small_extract).filter(
        "change = 'respelled'"
    )
    assert {row.found_as for row in respelled_df.collect()} == {"airport_fee double"}


def test_diff_reports_amendment_only_for_unambiguous_match(spark):
    unchanged, amended, ambiguous, withdrawn, added = (
        f"2025-03-0{day} 10:00" for day in range(1, 6)
    )
    old = [
        trip(unchanged),
        trip(amended),
        trip(amended),
        trip(ambiguous),
        trip(ambiguous, extra=0.0),
        trip(withdrawn),
    ]
    new = [
        trip(unchanged),
        trip(amended, tip_amount=9.0, total_amount=30.0),
        trip(ambiguous, extra=2.0),
        trip(added),
    ]
    changes_df = redeliveries.diff_records(
        records(spark, old), records(spark, [*new, trip("2025-04-01 10:00")])
    )
    assert sorted(redeliveries.summarize_changes(changes_df).collect()) == [
        ("2025-03", "added", None, 2, 48.0),
        ("2025-03", "amended", "tip_amount, total_amount", 1, 6.0),
        ("2025-03", "withdrawn", None, 4, -96.0),
    ]


def test_out_of_month_record_is_lost_unless_also_in_pickup_month_file(spark):
    rows = [
        trip("2025-02-27 10:00", vendor_id=None),
        trip("2025-02-27 10:00", vendor_id=None),
        trip("2025-02-27 10:00", vendor_id=None, file="2025-03"),
        *[trip("2025-02-28 10:00", file="2025-03")] * 2,
        trip("2025-02-28 11:00", rate_code_id=99, file="2025-03"),
        trip(None),
    ]
    assert deliveries.lost_trips(records(spark, rows)).collect() == [
        ("2025-02", 4, 3, 2, 48.0)
    ]


def test_reversal_cancels_one_charge_and_remaining_charges_are_deduplicated(spark):
    charge = trip()
    reversal = trip(total_amount=-24.0, payment_type=3)
    unpaid = trip("2025-03-13 08:00", payment_type=3)
    orphan = trip("2025-03-14 08:00", total_amount=-5.0)
    trips_df = make_silver_trips(spark, [*[charge] * 4, reversal, unpaid, orphan])
    assert reversals.net_revenue(trips_df).collect() == [
        (2, 202503, 96.0, 24.0, 48.0, 24.0)
    ]
    matched = sorted(row[5:] for row in reversals.match_reversals(trips_df).collect())
    assert matched == [(5.0, 0, 1, 0, 1), (24.0, 4, 1, 1, 0)]


def test_volume_alerts_flag_missing_doubled_and_truncated_days_but_not_low_volume_sundays(
    spark,
):
    days = [datetime(2025, 3, 1, 12) + timedelta(days=offset) for offset in range(61)]
    volumes = {day: 5 if day.weekday() == 6 else 40 for day in days} | {
        days[10]: 0,
        days[20]: 80,
        days[60]: 0,
    }
    trips_df = make_silver_trips(
        spark, [trip(day) for day, volume in volumes.items() for _ in range(volume)]
    )
    assert sorted(distributions.daily_volume_alerts(trips_df).collect()) == [
        (date(2025, 3, 11), "Tuesday", 0, 40.0, 0.0),
        (date(2025, 3, 21), "Friday", 80, 40.0, 2.0),
        (date(2025, 4, 30), "Wednesday", 0, 40.0, 0.0),
    ]


def test_anomaly_limit_sweep_flags_only_values_above_threshold(spark):
    trips_df = make_silver_trips(
        spark, [trip(trip_distance=miles) for miles in (2.0, 10.0, 11.0, None, -1.0)]
    )
    results = distributions.anomaly_limit_sweep(
        trips_df, {"trip_distance": (1, 10)}
    ).collect()
    assert results == [
        ("trip_distance", 1.0, 3, 0.75, 72.0, None),
        ("trip_distance", 10.0, 1, 0.25, 24.0, 6.0),
    ]


def test_feed_gap_must_exceed_two_hours_and_can_cross_month_boundary(spark):
    pickups = [
        "2025-03-31 21:00",
        "2025-03-31 23:00",
        "2025-04-01 01:00:00.000001",
        "2025-04-01 01:59",
    ]
    trips_df = make_silver_trips(
        spark, [*map(trip, pickups), trip("2025-04-01 00:00", vendor_id=None)]
    )
    (gap,) = vendors.feed_gaps(trips_df).collect()
    assert gap[:3] == (2, datetime(2025, 3, 31, 23), datetime(2025, 4, 1, 1, 0, 0, 1))
    with pytest.raises(ValueError, match="shorter than an hour"):
        vendors.feed_gaps(trips_df, longer_than_hours=0)
