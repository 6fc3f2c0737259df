"""Tests for clustering resent trips against a brute-force pairwise comparison."""

import random
from datetime import datetime, timedelta

import pytest

from meterlake.audits.resent import resent_clusters
from meterlake.schemas import DROPOFF
from tests.support import make_silver_trips, trip

START = datetime(2025, 3, 31, 23, 50)


def clusters_by_brute_force(points):
    clusters = []
    for zone, x, y in points:
        neighbors = [
            c
            for c in clusters
            if any(z == zone and abs(a - x) <= 60 and abs(b - y) <= 60 for z, a, b in c)
        ]
        clusters = [c for c in clusters if c not in neighbors] + [
            [(zone, x, y), *(point for c in neighbors for point in c)]
        ]
    return sorted(
        (
            zones[0],
            len(xs),
            *(
                START + timedelta(seconds=offset)
                for offset in (min(xs), max(xs), max(ys))
            ),
        )
        for zones, xs, ys in (zip(*cluster) for cluster in clusters if len(cluster) > 1)
    )


def scattered(dice):
    """Generate many small point sets on a quarter-second grid, near the density at which clusters start to merge."""
    return [
        (zone, dice.randrange(1200) / 4, 900 + dice.randrange(1200) / 4)
        for zone in range(150)
        for _ in range(12)
    ]


def facing_corners(dice):
    """Generate pairs of diagonal grid cells whose bounding boxes are within tolerance but whose points may not be."""
    return [
        (
            zone,
            60 * side + 30 + dice.randrange(-8, 8) / 4,
            930 + 60 * side * slope + dice.randrange(-8, 8) / 4,
        )
        for zone, slope in enumerate([1, -1] * 150)
        for side in (0, 0, 1, 1)
    ]


def long_chain(_dice):
    """Generate points exactly one minute apart across a day and month boundary, then a gap just over the tolerance."""
    return [(1, 60 * step, 60 * step + 600) for step in range(1100)] + [
        (1, 66_000.25, 66_600)
    ] * 2


@pytest.mark.parametrize("layout", [scattered, facing_corners, long_chain])
def test_clusters_match_brute_force(spark, layout):
    points = layout(random.Random(5))
    rows = [
        trip(
            START + timedelta(seconds=x),
            pu_location_id=zone,
            **{DROPOFF: START + timedelta(seconds=y)},
        )
        for zone, x, y in points
    ]
    actual = (
        resent_clusters(make_silver_trips(spark, rows))
        .drop("vendor_id", "do_location_id", "total_amount")
        .toArrow()
    )
    assert sorted(
        tuple(row.values()) for row in actual.to_pylist()
    ) == clusters_by_brute_force(points)
