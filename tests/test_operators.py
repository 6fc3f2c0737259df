"""Tests for the generic operators against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterlake.operators import checks, combine, ordering, sampling
from meterlake.operators.compare import find_mismatched_groups
from meterlake.operators.components import connected_components
from tests.support import assert_same_rows, column, make_df


def test_order_statistics_match_sorted_list(spark):
    rng = random.Random(2)
    edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, -1e308]
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.choice([rng.choice(edge_values), round(rng.gauss(0, 30), 1)]),
        )
        for _ in range(3000)
    ]
    rows += [(3, 4.0), (4, None)]
    percentiles = (1, 10, 50, 80, 90, 100)
    positions = {
        f"p{percentile}": ordering.percentile_position(percentile)
        for percentile in percentiles
    }
    histogram_df = ordering.histogram(
        make_df(spark, rows, key="int", value="double"), ["key", "value"]
    )

    groups = defaultdict(list)
    for key, value in sorted(
        (row for row in rows if row[1] is not None),
        key=lambda row: (math.isnan(row[1]), row[1]),
    ):
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            *(
                values[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        ordering.order_statistics(histogram_df, ["key"], "value", positions),
        make_df(
            spark,
            expected,
            key="int",
            value_count="bigint",
            **dict.fromkeys(positions, "double"),
        ),
    )


def _shuffled_chain(length):
    nodes = random.Random(3).sample(range(10_000), length)
    return list(zip(nodes, nodes[1:]))


def _random_graph(num_edges):
    rng = random.Random(4)
    return [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(num_edges)]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        _shuffled_chain(150),
        [(500, leaf) for leaf in range(1000)],
        _random_graph(220),
    ],
    ids=["empty", "chain", "star", "random"],
)
def test_connected_components_match_label_propagation(spark, edges):
    expected = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in edges:
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    components_df = connected_components(make_df(spark, edges, a="bigint", b="bigint"))
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_stratified_sample_has_exact_size_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(sampling, "CANDIDATES_PER_SLICE", 50)
    sizes = {None: 1, 1: 100, 2: 101, 3: 20_000}
    rows = [
        (stratum, 0 if n % 2 else n)
        for stratum, size in sizes.items()
        for n in range(size)
    ]
    sample_df = sampling.stratified_sample(
        make_df(spark, rows, stratum="int", value="int"), ["stratum"], one_in=100
    )
    reordered_df = make_df(spark, rows[::-1], stratum="int", value="int").repartition(5)
    reordered_sample_df = sampling.stratified_sample(
        reordered_df, ["stratum"], one_in=100
    )

    assert_same_rows(sample_df, reordered_sample_df)
    sample_rows = sample_df.collect()
    assert Counter(row[:2] for row in sample_rows) == {
        (None, 1): 1,
        (1, 100): 1,
        (2, 101): 2,
        (3, 20_000): 200,
    }
    assert Counter((row.stratum, row.value) for row in sample_rows) <= Counter(rows)
    assert 70 < sum(row.stratum == 3 and row.value == 0 for row in sample_rows) < 130


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(40_000).select(F.lit(None).cast("int").alias("value"))
    assert abs(sampling.bernoulli_sample(duplicates_df, 0.1).count() - 4_000) < 300


def test_upsert_matches_null_keys(spark):
    target_df = make_df(
        spark, [(1, "kept"), (2, "old"), (None, "old")], key="int", value="string"
    )
    updates_df = make_df(
        spark, [(2, None), (None, "new"), (3, "added")], key="int", value="string"
    )
    assert dict(combine.upsert(target_df, updates_df, ["key"]).collect()) == {
        1: "kept",
        2: None,
        None: "new",
        3: "added",
    }


def test_group_comparison_detects_values_duplicates_and_null_positions_but_ignores_order(
    spark,
):
    left = [
        (0, 1, 2),
        (0, 3, 4),
        (1, 5, 5),
        (1, 5, 5),
        (2, 7, 7),
        (None, None, 1),
        (4, 0, 0),
    ]
    right = [
        (0, 3, 4),
        (0, 1, 2),
        (1, 6, 6),
        (1, 6, 6),
        (2, 7, 7),
        (2, 7, 7),
        (None, 1, None),
        (5, 0, 0),
    ]
    dfs = (
        make_df(spark, rows, group="int", a="int", b="int") for rows in (left, right)
    )
    assert column(find_mismatched_groups(*dfs, ["group"]), "group") == [
        1,
        2,
        4,
        5,
        None,
    ]


def test_broadcast_requires_known_size_within_limit(spark, monkeypatch):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", 160)
    small_df = spark.range(10)
    large_df = spark.range(11)
    string_df = spark.range(1).selectExpr("string(id)")
    assert combine.broadcast_if_small(small_df) is not small_df
    assert combine.broadcast_if_small(large_df) is large_df
    assert combine.broadcast_if_small(string_df) is string_df


def test_each_check_type_reports_its_failure_count(spark):
    with_id = [(1, 10, 5.0, True), (1, 10, -1.0, True), (1, 99, -1.0, False)]
    without_id = [(None, 99, None, True), (None, None, 0.0, True)]
    child_df = make_df(
        spark,
        with_id + without_id,
        id="int",
        parent_id="int",
        amount="double",
        counts="boolean",
    )
    parent_df = make_df(spark, [(10,), (10,), (None,)], id="int")
    suite = [
        checks.Unique("child", "id"),
        checks.NotNull("child", "id"),
        checks.NotNull("child", "counts"),
        checks.ForeignKey("child", "parent_id", "parent", "id"),
        checks.MinValue("child", "amount", 0, scope="counts"),
        checks.Unique("empty", "id"),
    ]
    results_df = checks.evaluate_checks(
        suite, {"child": child_df, "parent": parent_df, "empty": parent_df.limit(0)}
    )
    assert sorted(results_df.collect()) == [
        ("child", "amount", "accepted_range", 1, False),
        ("child", "counts", "not_null", 0, True),
        ("child", "id", "not_null", 2, False),
        ("child", "id", "unique", 1, False),
        ("child", "parent_id", "relationships", 2, False),
        ("empty", "id", "unique", 0, True),
    ]
    assert column(
        checks.find_null_values(child_df, ["id", "amount"]), "column_name"
    ) == ["amount", "id", "id"]
