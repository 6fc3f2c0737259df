"""A small synthetic test extract in which nearly every row is an edge case."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from meterlake.schemas import DROPOFF, PAYMENT_LOOKUP
from tests.support import PAYMENT_CODES, make_arrow_table, trip, write_trip_file

EDGE_CASE_VALUES = {
    "vendor_id": [None, 1, 9, -3],
    "passenger_count": [None, 0, -1, 96],
    "trip_distance": [None, 0.0, -0.0, -2.0, 100.0, 100.01, 9000.0],
    "rate_code_id": [None, 0, 2, 6, 7, 99],
    "store_and_fwd_flag": [None, "", " ", "y", "Ñ", "x" * 2000],
    "pu_location_id": [None, -1, 2**31 - 1],
    "do_location_id": [None, 0],
    "payment_type": [None, 0, 2, 3, -1, 2**40],
    "fare_amount": [None, 0.0, -16.0, 400.0],
    "tip_amount": [None, 0.0, -3.0],
    "tolls_amount": [None, -7.0],
    "total_amount": [None, 0.0, -0.0, -24.0, 1e7],
    "airport_fee": [None],
    DROPOFF: [None],
}
PAYMENT_CODE_EDITS = [
    (10, 3, "Waived, now billed", True),
    (2, 3, " waived ", False),
    (2, 0, "", True),
    (3, 1, "Twice", False),
    (3, 1, "Twice", False),
    (4, None, "No code", True),
    (4, None, "No code either", True),
    (5, 7, None, True),
    (6, 2, "Dinheiro à vista", False),
]


def write_edge_case_extract(folder: Path) -> None:
    rng = random.Random(7)
    raw = [
        row
        for month in ("2024-12", "2025-01", "2025-03", "2025-08", "2025-09")
        for row in _generate_month_trips(rng, month)
    ]
    raw += [
        *[trip("2025-03-20 17:00")] * 900,
        trip("2025-03-09 01:50", minutes=40),
        trip("2025-03-09 02:30", minutes=360),
        trip("2025-03-09 02:30:00.9", minutes=360.002),
        trip("2025-11-02 01:30", minutes=45, total_amount=None),
        trip("2025-01-31 23:59:59.999999", minutes=90),
        trip("2025-01-20 23:30", minutes=30),
        trip("2025-02-01 00:00", file="2025-01"),
        trip("2025-02-26 00:00", file="2025-03"),
        trip("2025-02-25 23:59:59.999999", file="2025-03"),
        trip("1969-12-31 23:59:59.5", file="2025-03"),
        trip("2025-03-05 10:00", trip_distance=math.nan),
        trip(None, file="2025-03"),
        trip("2025-01-10 10:00", file="2025-06"),
    ]
    complete = [
        *(
            row
            for row in raw
            if row["source_year_month"] == "2025-01" and rng.random() < 0.9
        ),
        *_generate_month_trips(rng, "2025-01", rows=20),
        trip(None, file="2025-08"),
        *(
            {**row, "vendor_id": 11}
            for row in _generate_month_trips(rng, "2025-10", rows=60)
        ),
    ]
    incomplete = [
        *_generate_month_trips(rng, "2025-03", rows=10),
        *_generate_month_trips(rng, "2025-10", rows=10),
    ]
    incoming = [
        {**row, "is_complete": is_complete}
        for rows, is_complete in ((complete, True), (incomplete, False))
        for row in rows
    ]
    legacy = [
        *_generate_month_trips(rng, "2024-10", rows=60),
        trip(
            "2024-10-05 10:00",
            passenger_count=math.nan,
            rate_code_id=math.nan,
            trip_distance=math.nan,
        ),
        *_generate_month_trips(rng, "2024-11", rows=10),
        trip("2024-11-05 10:00", passenger_count=1.5),
        trip("2024-09-05 10:00", vendor_id=2**31),
        *_generate_month_trips(rng, "2024-12", rows=10),
    ]
    rng.shuffle(raw)

    write_trip_file(folder / "raw_trips.parquet", raw, source_year_month="string")
    write_trip_file(
        folder / "incoming_trips.parquet",
        incoming,
        source_year_month="string",
        is_complete="boolean",
    )
    write_trip_file(
        folder / "legacy_trips.parquet",
        legacy,
        **dict.fromkeys(("vendor_id", "pu_location_id", "do_location_id"), "bigint"),
        **dict.fromkeys(("passenger_count", "rate_code_id"), "double"),
        cbd_congestion_fee=None,
        meter_note="string",
        source_year_month="string",
    )
    pq.write_table(
        make_arrow_table(PAYMENT_CODES, PAYMENT_LOOKUP.columns),
        folder / "payment_codes.parquet",
    )
    edit_columns = {"batch_id": "bigint", **PAYMENT_LOOKUP.columns}
    pq.write_table(
        make_arrow_table(PAYMENT_CODE_EDITS, edit_columns),
        folder / "payment_code_edits.parquet",
    )


def _generate_month_trips(
    rng: random.Random, month: str, rows: int = 300
) -> list[dict]:
    """Generate trips clustered around the start of a month, including duplicates, reversals and resent records."""
    trips = []
    for _ in range(rows):
        pickup = datetime.fromisoformat(f"{month}-01") + timedelta(
            seconds=rng.uniform(-50_000, 400_000)
        )
        minutes = rng.choice([0, -5, 361, *(rng.uniform(1, 50) for _ in range(20))])
        values = {
            "file": month,
            "pu_location_id": rng.randint(1, 9),
            "do_location_id": rng.randint(1, 9),
            "trip_distance": round(rng.lognormvariate(1, 1), 2),
            "fare_amount": round(rng.uniform(5, 40), 1),
            "total_amount": rng.choice([24.0, round(rng.uniform(8, 60), 2)]),
            **{
                name: rng.choice(edge_cases)
                for name, edge_cases in EDGE_CASE_VALUES.items()
                if rng.random() < 0.07
            },
        }
        trips.append(trip(pickup, minutes, **values))
        while rng.random() < 0.2:
            pickup += timedelta(seconds=rng.choice([0, 0, 25, 60, 60.000001]))
            overrides = rng.choice([{}, {"tip_amount": 1.0}, {"total_amount": -24.0}])
            trips.append(trip(pickup, minutes, **{**values, **overrides}))
    return trips
