"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import queries, shingles
from meterlake.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)


def expected_classes(rows):
    shingle_sets = {}
    for doc_id, text, *_ in rows:
        words = text.lower().split()
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, bool(words)))
        }
    link_counts = Counter()
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (overlap := len(left_set & right_set)) and overlap / (
            len(left_set) + len(right_set) - overlap
        ) >= 0.8:
            link_counts.update([left_id, right_id])
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingle_sets
    ]


def compute_classes(spark, rows, search=ChosenPathConfig()):
    return find_near_duplicate_classes(documents(spark, rows), search).select(
        "doc_id", "class_id", "n_links"
    )


@pytest.mark.parametrize(
    "search", [ChosenPathConfig(), ChosenPathConfig(small_bucket=3, block_sets=9)]
)
def test_classes_and_links_match_brute_force(spark, search):
    chain_words = random_text("chain", 400).split()
    base_words = random_text("base", 90).split()
    rows = [
        *((n, " ".join(chain_words[5 * n : 5 * n + 100])) for n in range(40)),
        *(
            (100 + n, " ".join([*base_words[:n], f"edit{n}", *base_words[n + 1 :]]))
            for n in range(90)
        ),
        *((200 + n, " \n".join(base_words).upper()) for n in range(5)),
        (300, random_text("limit", 14)),
        (301, random_text("limit", 12)),
        (302, random_text("limit", 9)),
        (303, "too short"),
        (304, "Too short"),
        (305, "too"),
        (306, ""),
        (307, ""),
    ]
    assert to_multiset(compute_classes(spark, rows, search)) == to_multiset(
        expected_classes(rows)
    )


def test_pairs_at_threshold_meet_target_recall(spark):
    rows = [
        (2 * n + extra, random_text(n, 84 + 20 * extra))
        for n in range(400)
        for extra in (0, 1)
    ]
    search = ChosenPathConfig(recall=0.9, small_bucket=1)
    assert (
        compute_classes(spark, rows, search).filter("n_links = 1").count() / len(rows)
        > 0.86
    )
    assert search.runs() < ChosenPathConfig().runs()


def test_recall_holds_at_max_depth_with_minhash_tokens_shared_across_runs():
    rng = np.random.default_rng(1)
    search = ChosenPathConfig()
    num_pairs = 1_000_000
    match_rate = (
        rng.binomial(shingles.NUM_MINHASH_TOKENS, search.threshold, num_pairs)
        / shingles.NUM_MINHASH_TOKENS
    )
    path_counts = np.full(num_pairs, search.runs())
    for _ in range(search.max_depth):
        path_counts = rng.binomial(
            path_counts + rng.binomial(path_counts, 1 / search.threshold - 1),
            match_rate,
        )
    allowed_misses = num_pairs * (1 - search.recall)
    assert np.sum(path_counts == 0) <= allowed_misses + 3 * allowed_misses**0.5


def test_run_count_at_extreme_thresholds():
    assert ChosenPathConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError, match="cannot reach"):
        ChosenPathConfig(threshold=0.01).runs()


@pytest.mark.parametrize("size", [5, 100, 2000])
def test_minhash_match_rate_approximates_jaccard_similarity(size):
    texts = [
        random_text(n, 4 + count) for n in range(60) for count in (size, size * 4 // 5)
    ]
    tokens = shingles.compute_minhash_tokens(
        *shingles.build_shingle_sets(pa.array(texts), 5)
    ).reshape(60, 2, -1)
    assert np.mean(tokens[:, 0] == tokens[:, 1]) == pytest.approx(0.8, abs=0.02)


def test_keeps_one_row_per_class_with_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (9500, random_text("one", 69)),
            (None, random_text("other", 71)),
        ],
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        documents(spark, dict.fromkeys(edge_case_rows()))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_chosen_path_join_query_on_sample_data(spark, medium_extract):
    assert to_multiset(queries.chosen_path_join(spark, medium_extract)) == to_multiset(
        expected_classes(read_sample_rows(medium_extract))
    )
