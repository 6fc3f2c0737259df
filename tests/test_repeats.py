"""Tests for detecting duplicate keys without shuffling the unique ones."""

import re

import pytest
from meterlake.operators import combine
from meterlake.operators.checks import Unique
from meterlake.schemas import FACT_TRIPS
from tests.support import column, make_df

KEY_SHUFFLE_PATTERN = r"Exchange .*trip_sk"
UNIQUE_KEYS = [
    ("a", 20250101, "2025-01"),
    ("b", 20250102, "2025-01"),
    ("c", 20250201, "2025-02"),
]
INVALID_KEYS = [
    *UNIQUE_KEYS,
    *[("a", 20250101, "2025-01"), ("b", None, "2025-01"), (None, 20250301, "2025-03")]
    * 2,
    ("a", 20250102, "2025-01"),
    ("a", 20250201, "2025-02"),
]


def store_keys(lake, keys):
    lake.fact.replace_months(
        make_df(lake.spark, keys, **FACT_TRIPS.columns), [month for _, _, month in keys]
    )


def test_possible_matches_filters_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", 24 * 512)
    monkeypatch.setattr(combine, "FILTER_WORDS", 512, raising=False)
    candidate_ids = column(
        combine.possible_matches(spark.range(20_000), spark.range(2_000), ["id"]), "id"
    )
    assert candidate_ids[:2_000] == list(range(2_000))
    assert len(candidate_ids) < 2_400


@pytest.mark.parametrize("words", [1, 1 << 21])
def test_duplicate_string_key_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(combine, "FILTER_WORDS", words, raising=False)
    keys = [*map(str, range(500)), *map(str, range(100)), "0", None, None]
    violations_df = Unique("keys", "key").violations(
        {"keys": make_df(spark, [(key,) for key in keys], key="string")}
    )
    assert dict(violations_df.collect()) == {**{str(n): 2 for n in range(100)}, "0": 3}
