"""Tests for row numbering of duplicate rows and the trip surrogate keys derived from it."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlake.operators import combine, numbering
from meterlake.operators.labels import label_trips
from meterlake.operators.star import TIE_BREAKERS, with_trip_keys
from meterlake.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    physical_plan,
    records,
    trip,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys, one with duplicate rows and one with distinct rows, and many small groups."""
    rng = random.Random(1)
    edge_values = [None, math.nan, -1.5, 0.0, 2.0]
    rows = [
        *((1, rng.choice(edge_values), "a") for _ in range(30_000)),
        *((None, rng.random(), rng.choice(["a", None])) for _ in range(20_000)),
        *(
            (rng.randint(2, 900), rng.choice(edge_values), rng.choice("ab"))
            for _ in range(3_000)
        ),
    ]
    rng.shuffle(rows)
    return make_df(spark, rows, key="int", tip="double", note="string")


@pytest.mark.parametrize("broadcast_bytes", [combine.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("clustered", [False, True])
def test_skewed_row_numbers_match_window_row_number(
    skewed, monkeypatch, broadcast_bytes, clustered
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", broadcast_bytes)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(
            F.asc_nulls_last("tip"), F.asc_nulls_last("note")
        )
    )
    assert_same_rows(
        numbering.with_row_number(skewed, ["key"], ["tip"], "n", clustered),
        skewed.withColumn("n", row_number),
    )


@pytest.mark.parametrize("renamed", ["key", "tip", "note"])
def test_skewed_input_may_have_column_named_copies(skewed, renamed):
    df = skewed.withColumnRenamed(renamed, "copies")
    key, *order_cols = df.columns
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order_cols))
    )
    assert_same_rows(
        numbering.with_row_number(df, [key], order_cols[:1], "n"),
        df.withColumn("n", row_number),
    )


def test_hot_key_is_split_across_partitions(skewed):
    numbered_df = numbering.with_row_number(skewed, ["key"], ["tip"], "n").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(column(numbered_df.filter("key = 1").groupBy("task").count(), "count"))
        < 15_000
    )


def test_regular_rows_use_one_range_shuffle_despite_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(numbering, "LARGE_GROUP_ROWS", 10)
    df = spark.range(25_000).selectExpr("IF(id < 20000, id % 2000, id) AS key")
    numbered_df = numbering.with_row_number(df, ["key"], [], "n", clustered=True)
    assert re.findall(r"\bExchange (\w+)", physical_plan(numbered_df)) == [
        "rangepartitioning"
    ]
    assert numbered_df.agg(F.count_distinct("key", "n"), F.max("n")).first() == (
        25_000,
        10,
    )


@pytest.mark.parametrize(
    "words, alone",
    [(numbering.SIEVE_WORDS, 60_000), (16, 60_000), (numbering.SIEVE_WORDS, 9)],
)
def test_prefiltered_row_numbers_match_window_row_number(
    spark, skewed, monkeypatch, words, alone
):
    monkeypatch.setattr(numbering, "SIFTED_FROM_ROWS", 0)
    monkeypatch.setattr(numbering, "SIEVE_WORDS", words)
    monkeypatch.setattr(numbering, "ROWS_PER_SIEVE_WORD", 10_000)
    df = skewed.union(
        spark.range(1_000, 1_000 + alone).selectExpr("int(id)", "1D", "'a'")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(
            F.asc_nulls_last("tip"), F.asc_nulls_last("note")
        )
    )
    assert_same_rows(
        numbering.with_row_number_mostly_distinct(df, ["key"], ["tip"], "n"),
        df.withColumn("n", row_number),
    )


@pytest.mark.parametrize("repeated", [[], [0.0, -0.0, None, None, math.nan, -math.nan]])
def test_unique_trips_get_same_keys_without_shuffle(spark, monkeypatch, repeated):
    rows = [
        trip(total_amount=amount, tip_amount=n)
        for n, amount in enumerate([*repeated, *range(1, 200)])
    ]
    trips_df = materialize(label_trips(records(spark, rows)).repartition(4)).withColumn(
        "task", F.spark_partition_id()
    )
    expected = with_trip_keys(trips_df, clustered=True).toArrow()
    monkeypatch.setattr(numbering, "SIFTED_FROM_ROWS", 0)
    prefiltered_df = with_trip_keys(trips_df, clustered=True)
    assert_same_rows(prefiltered_df, expected)
    moved_flags = prefiltered_df.selectExpr(
        "total_amount BETWEEN 1 AND 199 AND task != spark_partition_id() AS moved"
    ).collect()
    assert not any(row.moved for row in moved_flags)


def test_expand_copies_emits_one_numbered_row_per_copy(spark):
    sizes = [1, 2, numbering.LARGE_GROUP_ROWS, numbering.LARGE_GROUP_ROWS + 1, 23_456]
    expanded_df = numbering.expand_copies(
        make_df(spark, [(n, n) for n in sizes], size="int", copies="bigint"), "n"
    )
    assert sorted(expanded_df.collect()) == [
        (size, n) for size in sizes for n in range(1, size + 1)
    ]


def test_surrogate_key_is_md5_of_natural_key_and_row_number(spark):
    keyed_df = with_trip_keys(
        label_trips(records(spark, [trip(passenger_count=None, total_amount=-0.0)]))
    )
    hash_input = "2-2025-03-12 08:00:00-2025-03-12 08:15:00-41-87-1-<null>-3.5-0.0-1"
    assert column(keyed_df, "trip_sk") == [hashlib.md5(hash_input.encode()).hexdigest()]


def test_surrogate_keys_are_unique_and_independent_of_input_order(spark):
    rows = [trip(tip_amount=tip) for tip in (None, 5.0, 1.0, 1.0)]
    rows += [trip(pu_location_id=None), trip(do_location_id=None)]
    forward_df, reversed_df = (
        with_trip_keys(label_trips(records(spark, ordered_rows)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
    assert len(set(column(forward_df, "trip_sk"))) == len(rows)
