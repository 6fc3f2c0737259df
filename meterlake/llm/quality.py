"""Quality filtering: per-document text statistics and removal of boilerplate lines repeated across a host's documents.

Uses only built-in DataFrame functions. Each text is read once and reduced to a profile. Line hashes are shuffled
instead of text, and are pre-aggregated within each task so that a hot host or line does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.documents import (
    DOC_KEY,
    apply_line_edits,
    doc_id,
    document_key,
    non_blank_lines,
    bind_once,
    window_starts,
    sanitize_text,
)
from meterlake.llm.joins import materialize_join_side
from meterlake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated n-grams. A line is boilerplate for a host if it appears in more than ``max_line_documents`` of
    the host's documents, or in more than ``max_line_share`` of them and at least ``min_line_documents``. A document is
    ``depleted`` if removing boilerplate leaves fewer than ``min_chars_left`` characters or less than
    ``min_share_left`` of its characters.
    """

    host_column: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 9
    max_line_share: float = 0.02
    min_line_documents: int = 4
    min_chars_left: int = 100
    min_share_left: float = 0.25

    def host(self) -> Column:
        """Return a hash of the host name."""
        return F.xxhash64(F.col(self.host_column).cast("string")).alias("host")


def assess(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per input row, with its statistics, its boilerplate lines and a ``kept`` flag.

    ``word_chars`` counts code points in words, ``n_symbols`` characters matching ``SYMBOL_PATTERN``, ``n_dup_lines``
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words in repeated trigrams.
    ``removed_lines`` holds the zero-based boilerplate line numbers. Boilerplate matching normalises case, whitespace
    and numbers, and blank lines are never removed.

    Identical texts count as one document, so a heavily duplicated page is left for deduplication rather than dropped
    entirely. Duplicate rows each get the same result. Null and empty texts have no words and fail. Null hosts are
    treated as one host, null ids are preserved, other columns are ignored, and empty input produces empty output.
    Cost per text is O(n log n).
    """
    profiles = materialize(_profile_documents(docs, rules))
    lines = profiles.select(DOC_KEY, "host", "text_hash", F.inline("lines"))
    boilerplate = (
        lines.join(
            materialize_join_side(_find_frequent_lines(profiles, lines, rules)),
            ["host", "line"],
            "left_semi",
        )
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("number", "chars"))).alias("removed"))
    )

    total_chars = _array_sum("lines.chars")
    remaining_chars = _array_sum("lines.chars") - _array_sum("removed.chars")
    too_short = (remaining_chars < rules.min_chars_left) | (
        remaining_chars < rules.min_share_left * total_chars
    )
    depleted = F.isnotnull("removed") & too_short
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    return profiles.join(materialize_join_side(boilerplate), DOC_KEY, "left").select(
        DOC_KEY,
        "doc_id",
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.coalesce("removed.number", F.array()).alias("removed_lines"),
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess``, with boilerplate lines removed and all columns preserved."""
    edits = (
        assess(docs, rules)
        .filter("NOT kept OR size(removed_lines) > 0")
        .select(DOC_KEY, "kept", "removed_lines")
    )
    return apply_line_edits(docs, edits.distinct(), document_key(rules.host()))


def _profile_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        document_key(rules.host()), doc_id(), rules.host(), sanitize_text()
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": non_blank_lines(F.col("text")),
        }
    )
    statistics = (
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        F.size("lines") - F.size(F.array_distinct("lines.text")),
        bind_once(F.col("words"), _count_repeated_words),
    )
    return tokenized.select(
        DOC_KEY,
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        *(
            value.cast("long").alias(name)
            for name, value in zip(STATISTIC_COLUMNS, statistics)
        ),
        F.transform("lines", _profile_line).alias("lines"),
    )


def _profile_line(line: Column) -> Column:
    single_spaced = F.regexp_replace(F.lower(line["text"]), r"\s\s+|[\x09-\x0D]", " ")
    normalised = F.trim(F.regexp_replace(single_spaced, "[0-9]+", "0"))
    return F.struct(
        line["number"].alias("number"),
        F.xxhash64(normalised).alias("line"),
        F.length(line["text"]).alias("chars"),
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    host_counts = materialize_join_side(
        profiles.groupBy("host").agg(
            F.count_distinct("text_hash").alias("host_documents")
        )
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("text_hash").alias("documents")
    )
    doc_count = F.col("documents")
    exceeds_max_count = doc_count > rules.max_line_documents
    meets_min_count = doc_count >= rules.min_line_documents
    exceeds_max_share = meets_min_count & (
        doc_count > rules.max_line_share * F.col("host_documents")
    )
    return (
        line_counts.filter(exceeds_max_count | meets_min_count)
        .join(host_counts, "host")
        .filter(exceeds_max_count | exceeds_max_share)
        .select("host", "line")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by a 32-bit hash packed with their position. Those with equal hashes are then compared by text
    to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    candidates = _filter_shared_prefixes(
        F.transform(window_starts(words, WINDOW_WORDS), pack_hash_and_position),
        lambda entry: F.shiftright(entry, 32),
    )
    repeated_ngrams = _filter_shared_prefixes(
        F.transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    word_positions = F.transform(
        repeated_ngrams,
        lambda entry: F.sequence(entry["start"], entry["start"] + WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_shared_prefixes(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix with another entry, by sorting and comparing adjacent entries."""

    def filter_adjacent_matches(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, index: Column) -> Column:
            return get_prefix(entry).isin(
                get_prefix(F.get(sorted_entries, index - 1)),
                get_prefix(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, matches_neighbour)

    return bind_once(F.sort_array(entries), filter_adjacent_matches)


def _array_sum(column_name: str) -> Column:
    return F.aggregate(column_name, F.lit(0).cast("long"), lambda acc, x: acc + x)
