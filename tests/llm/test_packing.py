"""Tests for best-fit bin packing (against an exhaustive bin search) and packing constraints."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_documents,
    compute_token_lengths,
)
from meterlake.llm.tokenizing import Vocabulary
from tests.llm.corpus import to_multiset, documents, edge_case_rows, random_text, table
from tests.support import make_df


def validate_bins(chunks, config):
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in bin_chunks), initial=0
        )
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == offsets and total_tokens <= config.capacity
        for column, limit in (("source", config.max_per_source), ("cluster", 1)):
            assert all(
                n <= limit
                for value, n in Counter(chunk[column] for chunk in bin_chunks).items()
                if value is not None
            )
    return bins


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_assigns_each_item_to_fullest_compatible_bin(max_per_source):
    rng = random.Random(1)
    config = PackingConfig(100, max_per_source)
    items = [
        (rng.randint(1, 60), rng.choice([0, 1, 1, 2, 4]), rng.choice([0, 0, 1, 2, 4]))
        for _ in range(600)
    ]
    bins = defaultdict(list)
    for (size, source, cluster), assigned_bin, offset in zip(
        items, *pack_best_fit(*zip(*items), config)
    ):
        candidate_loads = {
            bin_id: sum(item[0] for item in bin_items)
            for bin_id, bin_items in bins.items()
            if sum(item[0] for item in bin_items) + size <= 100
            and sum(bool(item[1] & source) for item in bin_items) < max_per_source
            and not any(item[2] & cluster for item in bin_items)
        }
        assert (
            candidate_loads[assigned_bin] == offset == max(candidate_loads.values())
            if candidate_loads
            else (assigned_bin, offset) == (len(bins), 0)
        )
        bins[assigned_bin].append((size, source, cluster))


def test_packing_is_valid_and_deterministic_with_skewed_sources_and_clusters(spark):
    rng = random.Random(2)
    config = PackingConfig(128, group_documents=200)
    rows = [
        (
            n,
            rng.choice(["hot", f"s{n % 9}", None]),
            rng.choice([0, n, None]),
            rng.randint(1, 300),
        )
        for n in range(1500)
    ]
    schema = {
        "doc_id": "bigint",
        "source": "string",
        "cluster": "bigint",
        "n_tokens": "bigint",
    }
    chunks = pack_documents(
        make_df(spark, [*rows, (-1, "s", 1, 0), (-2, "s", 1, None)], **schema), config
    ).collect()
    validate_bins(chunks, config)
    expected_chunks = [
        (row[0], start, min(row[3] - start, 128))
        for row in rows
        for start in range(0, row[3], 128)
    ]
    assert to_multiset(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in chunks
    ) == to_multiset(expected_chunks)
    assert to_multiset(
        pack_documents(make_df(spark, rows[::-1], **schema).repartition(3), config)
    ) == to_multiset(chunks)


def test_packs_every_token_of_edge_case_rows(spark):
    lengths_df = compute_token_lengths(
        documents(spark, edge_case_rows()), Vocabulary.load()
    )
    chunks = pack_documents(lengths_df).collect()
    validate_bins(chunks, PackingConfig())
    assert sum(chunk.n_tokens for chunk in chunks) == sum(
        row.n_tokens for row in lengths_df.collect()
    )
    assert Counter(
        chunk.doc_id for chunk in chunks if not chunk.token_start
    ) == Counter(row[0] for row in edge_case_rows())
    assert [chunk.n_tokens for chunk in chunks if chunk.doc_id == 9000] == [1]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            compute_token_lengths(documents(spark, []), Vocabulary.load())
        ).collect()
        == []
    )


def test_packing_query_puts_near_duplicates_in_different_bins(spark, tmp_path):
    near_duplicates = [
        (n, random_text("near", 60 + n), "en", f"near {n}") for n in range(3)
    ]
    near_duplicates += [
        (None, random_text("unnamed", 60 + n), "en", f"unnamed {n}") for n in range(3)
    ]
    rows = [*near_duplicates, *(row for row in edge_case_rows() if row[0] != 9006)]
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    chunks = queries.best_fit_packing(spark, str(tmp_path)).collect()
    validate_bins(chunks, PackingConfig())
    for source_prefix in ("near", "unnamed"):
        assert (
            len(
                {
                    chunk.bin_id
                    for chunk in chunks
                    if (chunk.source or "").startswith(source_prefix)
                }
            )
            == 3
        )
    lengths_df = compute_token_lengths(
        documents(spark, rows), Vocabulary.load()
    ).select("doc_id", "n_tokens")
    assert to_multiset(
        (chunk.doc_id, chunk.n_tokens) for chunk in chunks
    ) == to_multiset(lengths_df)


def test_packing_query_has_high_bin_utilization_on_sample_data(spark, medium_extract):
    chunks = queries.best_fit_packing(spark, medium_extract).collect()
    assert sum(chunk.n_tokens for chunk in chunks) > 0.95 * 2048 * len(
        validate_bins(chunks, PackingConfig())
    )
