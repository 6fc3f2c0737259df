"""Tests for block-max WAND search (against exhaustive scoring) and benchmark leak detection."""

import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.bm25 import InvertedIndex
from meterlake.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import make_df

# Synthetic benchmark questions and answers.
BENCHMARK_ITEMS = [
    (n, random_text(("q", n), 30), random_text(("a", n), 12)) for n in range(20)
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (30, None, None),
    (31, "word", ""),
    (None, random_text("alone", 20), None),
    (32, random_text("mc", 6), "B"),
]


def items(spark, rows):
    return make_df(spark, rows, item_id="bigint", question="string", answer="string")


@pytest.mark.parametrize("block", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5])
def test_search_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(block)
    weights = rng.random((60, 200)) ** 3 * (
        rng.random((60, 200)) < np.linspace(0.05, 0.9, 60)[:, None]
    )
    query_matrix = rng.random((50, 60)) < 0.2
    terms, item_ids = weights.nonzero()
    index = InvertedIndex(
        terms.astype(np.uint64), item_ids, weights[terms, item_ids], block
    )

    query_ids, query_terms = query_matrix.nonzero()
    matched_positions, term_ids = index.look_up(
        np.append(query_terms, 999).astype(np.uint64)
    )
    actual = {
        (query, item): score
        for query, item, score in index.search(
            query_ids[matched_positions], term_ids, threshold
        )
    }
    scores = query_matrix @ weights
    assert actual == pytest.approx(
        {pair: scores[pair] for pair in zip(*(scores >= threshold).nonzero())}
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_words=400)]
)
def test_find_leaks_verifies_question_and_answer_overlap(spark, search):
    edited_words = BENCHMARK_ITEMS[4][1].split()
    edited_words[10] = "changed"
    rows = [
        (
            0,
            f"{random_text(0, 50_000)} {BENCHMARK_ITEMS[0][1]} Answer: {BENCHMARK_ITEMS[0][2]}",
        ),
        (
            1,
            f"{random_text(1, 110)} \N{LEFT DOUBLE QUOTATION MARK}{BENCHMARK_ITEMS[1][1].upper().replace(' ', ', ')} {random_text(-1, 99)}",
        ),
        (2, BENCHMARK_ITEMS[2][2]),
        (3, " ".join(reversed(BENCHMARK_ITEMS[3][1].split()))),
        (4, " ".join([*edited_words, BENCHMARK_ITEMS[4][2], *BENCHMARK_ITEMS[5][1:]])),
        (5, f"{random_text(5, 40)} {random_text(('q', 6), 7)} b"),
        (6, f"{random_text('alone', 20)} {random_text('mc', 6)}? (B)"),
    ]
    result = find_leaks(
        documents(spark, rows), items(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS), search
    ).collect()
    assert {
        row.doc_id: [(leak.item_id, *leak[2:]) for leak in row.leaks] for row in result
    } == {
        0: [(0, 1, 1)],
        1: [(1, 1, 0)],
        2: [(2, 0, 1)],
        3: [],
        4: [(4, 29 / 30, 1), (5, 1, 1)],
        5: [],
        6: [(None, 1, None), (32, 1, 1)],
    }


def test_13_gram_overlap_is_a_leak_regardless_of_item_length(spark):
    # Synthetic benchmark items. The last one contains repeated text.
    word_counts = [(40, 19), (200, 100), (3000, 30)]
    long_items = [
        (n, random_text(("lq", n), question_len), random_text(("la", n), answer_len))
        for n, (question_len, answer_len) in enumerate(word_counts)
    ]
    long_items.append(
        (3, f"{'on and ' * 40}{random_text('lq', 200)}", random_text("la", 30))
    )
    excerpts = [
        (0, 21, 28),
        (1, 50, 99),
        (2, 1500, 13),
        (2, 2994, 13),
        (3, 0, 13),
        (2, 1500, 12),
        (0, 34, 12),
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    random_text(n, 6055),
                    *" ".join(long_items[item_id][1:]).split()[start : start + size],
                    random_text(-n - 1, 20),
                ]
            ),
        )
        for n, (item_id, start, size) in enumerate(excerpts)
    ]
    leaks_per_doc = [
        row.leaks
        for row in find_leaks(documents(spark, rows), items(spark, long_items))
        .orderBy("doc_id")
        .collect()
    ]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_doc] == [
        [0],
        [1],
        [2],
        [2],
        [3],
        [],
        [],
    ]
    assert leaks_per_doc[2][0][1:] == pytest.approx((12 / 3029, 13 / 3000, 0), rel=0.01)


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (None, BENCHMARK_ITEMS[1][1]),
            (9004, BENCHMARK_ITEMS[2][1]),
            (9004, BENCHMARK_ITEMS[2][1]),
        ],
    )
    assert to_multiset(
        drop_contaminated(docs_df, items(spark, BENCHMARK_ITEMS))
    ) == to_multiset(documents(spark, edge_case_rows()))


def test_handles_empty_documents_and_empty_benchmark(spark):
    assert (
        drop_contaminated(documents(spark, []), items(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, edge_case_rows()), items(spark, [])
    ).count() == len(edge_case_rows())


def test_split_items_uses_last_third_of_text_as_answer(spark):
    benchmark_df = make_df(
        spark, [(1, "a b\nc d e f"), (2, None)], item_id="bigint", text="string"
    )
    assert to_multiset(split_items(benchmark_df)) == to_multiset(
        [(1, "a b c d", "e f"), (2, "", "")]
    )


def test_benchmark_leaks_query_on_sample_data(spark, medium_extract):
    def extract_ngrams(text):
        words = text.split()
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    texts = {row[0]: row[1] for row in read_sample_rows(medium_extract)}
    benchmark_texts = [
        text for _, text in read_sample_rows(medium_extract, "benchmark")
    ]
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_texts))
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_extract).collect()
        if row.contaminated
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item_text in text for item_text in benchmark_texts)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        extract_ngrams(texts[doc_id]) & benchmark_ngrams for doc_id in flagged_ids
    )
