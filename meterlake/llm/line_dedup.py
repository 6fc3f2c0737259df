"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``min_run`` consecutive lines, the line with the minimum hash is selected as a fingerprint. Identical
runs of that length select the same line, so no duplicate is missed. Positions that share a fingerprint are extended
backwards and forwards, and each extension is matched only against its earliest occurrence. A line that appears in a
third of the corpus is therefore aggregated rather than compared pairwise with all its other occurrences.

A line can be a whole paragraph, so passages with fewer lines but many words are fingerprinted separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.documents import (
    DOC_KEY,
    apply_line_edits,
    document_key,
    non_blank_lines,
    select_keyed_text,
    bind_once,
    window_starts,
)
from meterlake.llm.joins import materialize_join_side
from meterlake.sources.scratch import materialize

MIN_RUN_LINES = 3
MAX_WORDS = 50


def find_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return one row per input row, with ``n_lines``, the zero-based ``removed_lines``, and their count of runs, ``n_runs``.

    A line is removed if it belongs to a run of consecutive lines that also starts earlier, either in a document with a
    smaller id or in the same document. The run must have at least ``min_run`` lines or more than ``max_words`` words.
    Leading and trailing whitespace is ignored. Blank lines are not counted, do not interrupt a run and are never
    removed. A document is ``kept`` unless all its lines are removed.

    Null ids sort last, and different texts with the same id are ordered by hash. Duplicate rows are treated as one
    document and each gets the same result. Null and empty texts have no lines and are kept. Other columns are ignored,
    and empty input produces empty output. Cost is linear in the number of lines, even for long or repetitive texts.
    """
    if min_run < 1:
        raise ValueError("a run has at least one line")
    hashed_lines = F.transform(
        non_blank_lines(F.col("text")), lambda line: _hash_line(line, max_words)
    )
    profiles = materialize(
        select_keyed_text(docs).select(DOC_KEY, "doc_id", hashed_lines.alias("lines"))
    )

    winnowed = bind_once(F.col("lines.hash"), lambda hashes: winnow(hashes, min_run))
    passages = (
        _fingerprint_long_passages(F.col("lines"), width, max_words)
        for width in range(1, min_run)
    )
    fingerprints = profiles.select(DOC_KEY, F.inline(F.concat(winnowed, *passages)))
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidate_runs = materialize(
        _extend_fingerprints(
            fingerprints.join(
                materialize_join_side(duplicate_fingerprints),
                "fingerprint",
                "left_semi",
            ),
            min_run,
        )
    )

    location = F.struct(DOC_KEY, "start")
    first_occurrences = candidate_runs.groupBy("run").agg(
        F.min(location).alias("origin"), F.count("*").alias("count")
    )
    duplicate_runs = candidate_runs.join(
        materialize_join_side(first_occurrences.filter("count > 1").drop("count")),
        "run",
    ).filter(location > F.col("origin"))
    duplicate_lines = (
        duplicate_runs.select(
            DOC_KEY,
            F.explode(F.sequence("start", F.col("start") + F.size("run") - 1)).alias(
                "position"
            ),
        )
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("covered"))
    )

    removed_positions = F.coalesce("covered", F.array())
    run_starts = F.array_except(
        removed_positions, F.transform(removed_positions, lambda position: position + 1)
    )
    return profiles.join(
        materialize_join_side(duplicate_lines), DOC_KEY, "left"
    ).select(
        DOC_KEY,
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.transform(
            removed_positions, lambda position: F.col("lines")[position]["number"]
        ).alias("removed_lines"),
        F.size(run_starts).cast("long").alias("n_runs"),
        (F.isnull("covered") | (F.size(removed_positions) < F.size("lines"))).alias(
            "kept"
        ),
    )


def remove_repeated_runs(
    docs: DataFrame,
    min_run: int = MIN_RUN_LINES,
    keep_emptied: bool = False,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Remove the lines flagged by ``find_repeated_runs`` from ``docs``, preserving all columns.

    Documents that lose all their lines are dropped unless ``keep_emptied`` is set.
    """
    edits = find_repeated_runs(docs, min_run, max_words).filter("n_runs > 0")
    edits = edits.select(
        DOC_KEY, (F.col("kept") | F.lit(keep_emptied)).alias("kept"), "removed_lines"
    )
    return apply_line_edits(docs, edits.distinct(), document_key())


def winnow(hashes: Column, width: int) -> Column:
    """Select the leftmost minimum hash of each window, deduplicated by position.

    Each result holds the ``fingerprint`` and the hashes ``around`` it, starting at index ``first``. A match need not
    extend more than one window from its fingerprint, because the next fingerprint covers the lines beyond that.
    """

    def find_min_position(start: Column) -> Column:
        window = F.slice(hashes, start + 1, width)
        return (start + F.array_position(window, F.array_min(window)) - 1).cast("int")

    def build_fingerprint(position: Column) -> Column:
        context_start = F.greatest(position - width + 1, F.lit(0))
        context_hashes = F.slice(
            hashes, context_start + 1, position + width - context_start
        )
        return F.struct(
            hashes[position].alias("fingerprint"),
            context_start.alias("first"),
            context_hashes.alias("around"),
        )

    return F.transform(
        F.array_distinct(F.transform(window_starts(hashes, width), find_min_position)),
        build_fingerprint,
    )


def _fingerprint_long_passages(lines: Column, width: int, max_words: int) -> Column:
    """Fingerprint each window of ``width`` lines with more than ``max_words`` words, using the schema of ``winnow``."""

    def exceeds_max_words(start: Column) -> Column:
        return (
            sum(lines[start + offset]["words"] for offset in range(width)) > max_words
        )

    def build_fingerprint(start: Column) -> Column:
        line_hashes = F.slice(lines, start + 1, width)["hash"]
        return F.struct(
            F.xxhash64(line_hashes).alias("fingerprint"),
            start.alias("first"),
            line_hashes.alias("around"),
        )

    return F.transform(
        F.filter(window_starts(lines, width), exceeds_max_words), build_fingerprint
    )


def _extend_fingerprints(fingerprints: DataFrame, width: int) -> DataFrame:
    """Expand each fingerprint into every run of ``width`` lines that contains it. Shorter passages are unchanged."""
    max_offset = F.greatest(F.size("around") - width, F.lit(0))
    exploded = fingerprints.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), max_offset))
    )
    run = F.slice("around", F.col("skipped") + 1, width)
    return exploded.select(
        DOC_KEY, (F.col("first") + F.col("skipped")).alias("start"), run.alias("run")
    )


def _hash_line(line: Column, max_words: int) -> Column:
    """Return the line's number, hash and word count, capped at ``max_words + 1`` since only the threshold matters."""
    trimmed = F.btrim(line["text"], F.lit(" \t\v\f\r"))
    word_count = F.size(F.split(trimmed, r"\s+", max_words + 1))
    return F.struct(
        line["number"].alias("number"),
        F.xxhash64(trimmed).alias("hash"),
        word_count.alias("words"),
    )
