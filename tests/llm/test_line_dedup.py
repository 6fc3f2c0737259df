"""Tests for line deduplication against a sequential scan that tracks every run of lines."""

import random

import pytest
from pyspark.sql import functions as F

from meterlake.llm import line_dedup, queries
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)


def expected_rows(rows, min_run):
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        lines = text.split("\n")
        non_blank_indices, removed_indices = [
            n for n, line in enumerate(lines) if line.strip()
        ], set()
        for run_length in range(1, min_run + 1):
            for start in range(len(non_blank_indices) - run_length + 1):
                run = tuple(
                    lines[n].strip()
                    for n in non_blank_indices[start : start + run_length]
                )
                if run in seen and (
                    run_length == min_run or len(" ".join(run).split()) > 50
                ):
                    removed_indices.update(
                        non_blank_indices[start : start + run_length]
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", "e", ""]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(120)
    ] + [(120, "z\n" * 3000)]
    result_df = line_dedup.remove_repeated_runs(
        documents(spark, rows), min_run, keep_emptied=True
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        expected_rows(rows, min_run)
    )


@pytest.mark.parametrize(
    "long, short", [([51], [50]), ([26, 25], [25, 25]), ([300, 1], [1, 49])]
)
def test_removes_repeated_one_or_two_line_passages_over_fifty_words(spark, long, short):
    long, short = (
        "\n".join(random_text((sizes, n), size) for n, size in enumerate(sizes))
        for sizes in (long, short)
    )
    unchanged_rows = [(1, long), (2, short), (3, short)]
    docs_df = documents(
        spark, [*unchanged_rows, (4, long), (5, f"before\n{long}\nafter")]
    )
    assert to_multiset(line_dedup.remove_repeated_runs(docs_df)) == to_multiset(
        documents(spark, [*unchanged_rows, (5, "before\nafter")])
    )


@pytest.mark.parametrize("min_run", [3, 5])
def test_mixed_paragraphs_and_short_lines_match_reference(spark, min_run):
    rng = random.Random(min_run)
    lines = [
        random_text(n, size)
        for n, size in enumerate([0, 1, 2, 13, 14, 24, 25, 26, 49, 50, 51, 90] * 2)
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for n in range(200)]
    result_df = line_dedup.remove_repeated_runs(
        documents(spark, rows), min_run, keep_emptied=True
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        expected_rows(rows, min_run)
    )


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    rows = [(1, "a\nb\nc"), *edge_case_rows()]
    docs_df = documents(spark, [*rows, (2, "a\nb\n\nc"), (None, "x\na\nb\nc")])
    assert to_multiset(line_dedup.remove_repeated_runs(docs_df)) == to_multiset(
        documents(spark, [*rows, (None, "x")])
    )


def test_reports_maximal_runs(spark):
    docs_df = documents(spark, [(1, "\n".join("abcdefg")), (2, "\n".join("xabcdyefg"))])
    runs_df = line_dedup.find_repeated_runs(docs_df).select(
        "doc_id", "n_lines", "removed_lines", "n_runs", "kept"
    )
    assert to_multiset(runs_df) == to_multiset(
        [(1, 7, [], 0, True), (2, 9, [1, 2, 3, 4, 6, 7, 8], 2, True)]
    )


def test_winnowing_selects_minimum_of_each_window(spark):
    fingerprints_df = spark.range(1).select(
        F.inline(line_dedup.winnow(F.lit([5, 2, 8, 9, 7, 1]), 3))
    )
    assert to_multiset(fingerprints_df) == to_multiset(
        [(2, 0, [5, 2, 8, 9]), (7, 2, [8, 9, 7, 1]), (1, 3, [9, 7, 1])]
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_repeated_runs(documents(spark, [])).collect() == []


def test_winnowed_line_dedup_query_on_sample_data(spark, medium_extract):
    result_df = queries.winnowed_line_dedup(spark, medium_extract)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        expected_rows(read_sample_rows(medium_extract), line_dedup.MIN_RUN_LINES)
    )
