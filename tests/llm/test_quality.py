"""Tests for the quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from meterlake.llm import quality, queries
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import physical_plan


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_rows(rows):
    rows = [(row[0], row[1] or "", row[3] if len(row) > 3 else "site") for row in rows]

    def normalize_line(line):
        return re.sub(
            "[0-9]+", "0", " ".join(re.findall(r"\S+", line.lower(), re.ASCII))
        )

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for line in filter(None, map(normalize_line, text.split("\n"))):
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in rows:
        lines = {
            n: line for n, line in enumerate(text.split("\n")) if normalize_line(line)
        }
        doc_frequencies = {
            n: len(texts_by_host_line[host, normalize_line(line)])
            for n, line in lines.items()
        }
        boilerplate_indices = [
            n
            for n, count in doc_frequencies.items()
            if count > 9 or (count >= 4 and count > 0.02 * len(texts_by_host[host]))
        ]
        remaining_chars = sum(
            len(line) for n, line in lines.items() if n not in boilerplate_indices
        )
        too_little_content = bool(boilerplate_indices) and (
            remaining_chars < 100
            or remaining_chars < 0.25 * sum(map(len, lines.values()))
        )
        stats = expected_statistics(text)
        fails_rules = stats[0] < 50 or 100 * stats[4] > 50 * stats[0]
        yield doc_id, *stats, fails_rules, not fails_rules and not too_little_content, too_little_content, boilerplate_indices


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    notice = random_text("notice", 60)
    return [
        *(
            (n, f"{random_text(n, 60)}\n\n  Page {n * 37}\tOF the  site ")
            for n in range(10)
        ),
        *((n, f"{notice}\n{random_text(n, 5)}") for n in range(10, 20)),
        (20, f"{random_text(20, 60)}\npage 1 of the site", "en", "elsewhere"),
        *((n, random_text("mirrored", 60)) for n in range(30, 90)),
        *(
            (
                n,
                "".join(rng.choices("ab#\N{NO-BREAK SPACE}  \n\r\v", k=n * 3)),
                "en",
                f"h{n}",
            )
            for n in range(100, 130)
        ),
        (200, "x " * 60),
        (201, random_text(201, 49)),
        (202, random_text(202, 50)),
        (
            203,
            f"{random_text('half', 15)} {random_text(203, 30)} {random_text('half', 15)}",
        ),
        *edge_case_rows(),
    ]


def test_statistics_and_flags_match_reference(spark, rows):
    assert to_multiset(
        quality.assess(documents(spark, rows)).drop("doc_key")
    ) == to_multiset(expected_rows(rows))


def test_filter_removes_lines_and_documents_and_preserves_schema(spark, rows):
    docs_df = documents(spark, rows)
    filtered_df = quality.filter_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert not re.search("Python|Pandas|InArrow", physical_plan(filtered_df))

    filtered_rows = filtered_df.collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row[0] for row in expected_rows(rows) if row[7]
    )
    texts = {row.doc_id: row.text for row in filtered_rows}
    assert texts[3] == random_text(3, 60) + "\n"
    assert texts[20].endswith("page 1 of the site")
    assert {30, 202, 203} <= texts.keys() and not {10, 200, 201} & texts.keys()
    assert all(
        row.n_chars == len(row.text) and row.kept == "extra" for row in filtered_rows
    )


def test_removes_footer_in_ten_or_three_percent_of_documents_but_keeps_rare_quote(
    spark,
):
    rows, expected = [], []
    for num_docs, num_with_footer in [(200, 6), (500, 15), (1000, 10)]:
        for n in range(num_docs):
            body = random_text(
                (num_docs, n), 60
            ) + "\nA saying that few pages quote." * (n < 3)
            expected.append((len(rows), body))
            rows.append(
                (
                    len(rows),
                    body + "\nSubscribe to our newsletter" * (n < num_with_footer),
                    "en",
                    f"host {num_docs}",
                )
            )
    assert to_multiset(
        quality.filter_documents(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_documents(documents(spark, [])).collect() == []


def test_quality_rules_query_on_sample_data(spark, medium_extract):
    assert to_multiset(queries.quality_rules(spark, medium_extract)) == to_multiset(
        expected_rows(read_sample_rows(medium_extract))
    )
