"""Tests for induced suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import queries
from meterlake.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from meterlake.llm.substring_dedup import ShardingConfig, remove_repeated_substrings
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff"]), max_size=90
).map(b"".join)
TINY_SHARDING = ShardingConfig(
    region_bytes=50, crowded_pieces=3, group_pieces=4, shard_bytes=300
)


def expected_rows(rows, length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, database=None, max_examples=200)
@given(st.binary(max_size=60) | REPETITIVE_BYTES)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [b"", *(text[i:] for i in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize(
    "length, sharding",
    [(1, ShardingConfig()), (13, ShardingConfig()), (13, TINY_SHARDING)],
)
def test_removes_dense_overlapping_repeats(spark, length, sharding):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(80)
    ] + [(80, "q"), (81, "c" * 14)]
    assert to_multiset(
        remove_repeated_substrings(documents(spark, rows), length, sharding)
    ) == to_multiset(expected_rows(rows, length))


def test_handles_duplicates_edits_periodic_text_and_edge_case_rows(spark):
    passage = random_text("passage", 200)
    rows = [
        *(
            (
                n,
                f"{random_text(n, n)} {passage[: 500 + 7 * n]}!{passage[500 + 7 * n :]}",
            )
            for n in range(70)
        ),
        *((n, random_text("copied", 100)) for n in range(100, 140)),
        (200, "x" * 400),
        (201, "y" * 401),
        (202, "start " + "round and " * 30_000 + "end"),
        (203, "<" + random_text("edge", 90, "abc")[:399] + ">"),
        (204, "[" + random_text("edge", 90, "abc")[:399] + "]"),
        (205, random_text("halves", 90)[:300]),
        (206, random_text("halves", 90)[300:]),
        (207, random_text("halves", 90)),
        *edge_case_rows(),
    ]
    assert to_multiset(
        remove_repeated_substrings(
            documents(spark, rows), sharding=ShardingConfig(group_pieces=20)
        )
    ) == to_multiset(expected_rows(rows, 400))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_suffix_array_dedup_query_on_sample_data(spark, medium_extract):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in expected_rows(
            read_sample_rows(medium_extract), 400
        )
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, medium_extract)
    ) == to_multiset(expected)
