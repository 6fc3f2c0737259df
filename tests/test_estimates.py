"""Tests that approximate results fall within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from meterlake.estimates import queries, sketches
from meterlake.operators import sampling
from meterlake.schemas import TRIP_NATURAL_KEY, TRIP_MEASURES
from tests.support import column, run_sql, make_silver_trips, trip


@pytest.fixture(params=["odd_extract", "medium_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, extract):
    sql = f"""
        SELECT coalesce(pickup_year_month, 'all') AS period, measure, list(value ORDER BY value) AS ordered
        FROM (UNPIVOT valid_trips ON {', '.join(TRIP_MEASURES)} INTO NAME measure VALUE value)
        GROUP BY measure, ROLLUP (pickup_year_month)
    """
    exact = {
        (row["period"], row["measure"]): np.array(row["ordered"])
        for row in run_sql(extract, sql).to_pylist()
    }
    estimates = queries.approx_trip_percentiles(spark, extract).collect()
    expected_keys = [
        (*key, percent) for key in exact for percent in sketches.PERCENTILES
    ]
    assert sorted(row[:3] for row in estimates) == sorted(expected_keys)
    for period, measure, percent, count, estimate in estimates:
        values = exact[period, measure]
        min_rank = np.searchsorted(values, estimate) + 1
        max_rank = np.searchsorted(values, estimate, side="right")
        tolerance = 0.002 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percent * count / 100 <= max_rank + tolerance


def test_nan_ranks_above_all_other_values(spark):
    trips_df = make_silver_trips(
        spark, [trip(trip_distance=miles) for miles in (math.nan, 1.0, math.inf, 2.0)]
    )
    estimates_df = (
        sketches.percentile_estimates(trips_df, ["trip_distance"])
        .filter("period = 'all'")
        .orderBy("percent")
    )
    assert [str(row.estimate) for row in estimates_df.collect()] == [
        "1.0",
        "2.0",
        "inf",
        "nan",
        "nan",
    ]


def test_distinct_counts_are_within_five_percent(spark, extract):
    sql = f"""
        SELECT coalesce(pickup_year_month, 'all') AS period, count(*) AS row_count,
            count(DISTINCT ({', '.join(TRIP_NATURAL_KEY)})) AS distinct_trips,
            count(DISTINCT pu_location_id || '>' || do_location_id) AS distinct_routes
        FROM trips GROUP BY ROLLUP (pickup_year_month)
    """
    exact = sorted(tuple(row.values()) for row in run_sql(extract, sql).to_pylist())
    for estimated, expected in zip(
        sorted(queries.approx_distinct_trips(spark, extract).collect()),
        exact,
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sketches_are_overwritten_by_month_and_merge_without_double_counting(
    spark, lake
):
    initial_rows = [
        trip("2025-01-05 10:00"),
        trip("2025-02-05 10:00", pu_location_id=None),
        trip(),
        trip(),
    ]
    sketches.store_distinct_sketches(lake, make_silver_trips(spark, initial_rows))
    sketches.store_distinct_sketches(
        lake, make_silver_trips(spark, [trip(), trip(do_location_id=1)]), ["2025-03"]
    )
    expected = [
        ("2025-01", 1, 1, 1),
        ("2025-02", 1, 1, 0),
        ("2025-03", 2, 2, 2),
        ("all", 4, 4, 2),
    ]
    assert sorted(sketches.distinct_estimates(lake).collect()) == expected


def test_audit_sample_covers_every_stratum_evenly_over_time(spark, extract):
    sample = queries.audit_sample(spark, extract).toArrow()
    strata_columns = "vendor_id, pickup_year_month, is_valid_trip"
    stratum_size_sql = f"SELECT *, count(*) OVER (PARTITION BY {strata_columns}) AS stratum_rows FROM trips"
    population = run_sql(
        extract, f"SELECT {', '.join(sample.column_names)} FROM ({stratum_size_sql})"
    )
    sample_rows, population_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (sample, population)
    )
    assert Counter(sample_rows) <= Counter(population_rows)
    for stratum in {row[:4] for row in population_rows}:
        sample_times, stratum_times = (
            np.sort([row[4] for row in rows if row[:4] == stratum])
            for rows in (sample_rows, population_rows)
        )
        assert len(sample_times) == math.ceil(len(stratum_times) / 100)
        sample_cdf, stratum_cdf = (
            np.searchsorted(pickups, stratum_times, "right") / len(pickups)
            for pickups in (sample_times, stratum_times)
        )
        assert np.abs(sample_cdf - stratum_cdf).max() <= 3 / math.sqrt(
            len(sample_times)
        )


def test_sampled_indicators_are_within_six_standard_errors(spark, extract):
    sql = """
        SELECT year_month, count(*) AS trips, coalesce(sum(valid_revenue), 0) AS revenue,
            coalesce(sum(valid_revenue ** 2), 0) AS squares, avg(total_amount) AS ticket, stddev(total_amount) AS spread
        FROM valid_trips GROUP BY ALL
    """
    exact = {row["year_month"]: row for row in run_sql(extract, sql).to_pylist()}
    estimates = queries.sampled_indicators(spark, extract).collect()
    assert {month for month in exact if exact[month]["trips"] > 100} <= {
        row.year_month for row in estimates
    }
    for row in estimates:
        expected = exact[row.year_month]
        assert row.estimated_trips == 10 * row.sampled_trips
        assert abs(row.estimated_trips - expected["trips"]) <= 18 * math.sqrt(
            expected["trips"]
        )
        assert abs(row.estimated_revenue - expected["revenue"]) <= 18 * math.sqrt(
            expected["squares"]
        )
        if row.sampled_trips >= 30:
            assert abs(row.estimated_ticket - expected["ticket"]) <= 6 * expected[
                "spread"
            ] / math.sqrt(row.sampled_trips)


@pytest.mark.parametrize(
    ("copies", "chance"), [(1, 0.1), (30, 0.1), (250, 0.1), (400, 0.1), (30, 0.9)]
)
def test_duplicate_rows_are_sampled_independently(spark, copies, chance):
    num_groups = 2000
    df = spark.range(num_groups * copies).selectExpr(f"id % {num_groups} AS value")
    sampled_counts = column(sampling.sample_with_counts(df, chance), "copies")
    sampled_counts = [0] * (num_groups - len(sampled_counts)) + sampled_counts
    variance = copies * chance * (1 - chance)
    assert np.mean(sampled_counts) == pytest.approx(
        copies * chance, abs=4 * math.sqrt(variance / num_groups)
    )
    assert np.var(sampled_counts) == pytest.approx(variance, rel=0.2)
