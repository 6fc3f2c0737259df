"""Detect benchmark items in training documents using BM25 retrieval and question/answer overlap verification.

Term weights for all items are computed in Spark. The index is split into size-checked shards that are broadcast one
at a time, so searching never shuffles the documents. Each document is split into passages that overlap by the length
of the longest item. Each passage is a query, and every item that reaches the score threshold is verified. A verbatim
excerpt can account for an arbitrarily small fraction of a long item's score, so long n-grams have a separate index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DataError
from meterlake.llm import arrays
from meterlake.llm.bm25 import InvertedIndex
from meterlake.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    document_key,
    select_keyed_text,
    map_text_batches,
    sanitize_text,
)
from meterlake.llm.joins import materialize_join_side
from meterlake.llm.words import hash_ngrams, hash_ngrams_per_text, hash_words
from meterlake.operators.combine import union_all
from meterlake.sources.scratch import materialize, materialize_with_metrics

_ITEMS_SCHEMA = (
    "item_id long, question_words long, words array<long>, terms array<long>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS_SQL_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying benchmark items.

    A term is an n-gram of ``term_words`` words. An item is retrieved if a passage's BM25 score is at least
    ``min_score`` times the item's score against itself. The overlap of a question or answer is the fraction of its
    words covered by n-grams of ``match_words`` words that also occur in the passage. An item has leaked if both
    overlaps reach ``min_overlap``, or if one does with at least ``min_matched_words`` matched words. Regardless of
    score and overlap, it has also leaked if the passage contains ``run_words`` consecutive words of the item, which
    may span the question and the answer. ``index_words`` is the approximate maximum number of words per index shard.
    """

    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.15
    match_words: int = 5
    min_overlap: float = 0.5
    min_matched_words: int = 8
    min_stride: int = 64
    index_words: int = 500_000
    run_words: int = 13


def split_items(benchmark: DataFrame, answer_fraction: float = 1 / 3) -> DataFrame:
    """Split the ``text`` of each ``item_id`` into ``question`` and ``answer``, using the last words as the answer."""
    words = F.split(F.trim(sanitize_text()), r"\s+")
    question_length = F.size(words) - F.floor(F.size(words) * answer_fraction).cast(
        "int"
    )
    question = F.slice(words, 1, question_length)
    answer = F.slice(words, question_length + 1, F.size(words))
    return benchmark.select(
        "item_id",
        F.array_join(question, " ").alias("question"),
        F.array_join(answer, " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the ``leaks`` in each row of ``docs``, sorted by ``item_id``, each with the metrics of its best passage.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Matching ignores case and punctuation. A null or
    empty question or answer has a null overlap, and an item shorter than one term never matches. Duplicate items
    count once.

    ``leaks`` is empty for null and empty texts, and for all rows if ``items`` is empty. Long texts are not truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts, shard_results = select_keyed_text(docs), []
    for shard in _build_index_batches(items, search):
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
        scan = partial(_scan, part=broadcast_shard, search=search)
        shard_results.append(
            materialize(
                map_text_batches(
                    texts,
                    scan,
                    f"{DOC_KEY_FIELD}, doc_id long, leaks {_LEAKS_SQL_TYPE}",
                )
            )
        )
        broadcast_shard.destroy()

    merged, *other_results = shard_results
    if other_results:
        other_leaks = union_all(other_results).select(
            DOC_KEY, F.explode("leaks").alias("leak")
        )
        other_leaks = other_leaks.groupBy(DOC_KEY).agg(
            F.collect_set("leak").alias("more")
        )
        merged = merged.join(other_leaks, DOC_KEY, "left").withColumn(
            "leaks", F.concat("leaks", F.coalesce("more", F.array()))
        )
    return merged.select(DOC_KEY, "doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    contaminated_keys = materialize_join_side(
        find_leaks(docs, items, search)
        .filter("size(leaks) > 0")
        .select(DOC_KEY)
        .distinct()
    )
    return (
        docs.select(F.struct("*").alias("row"), document_key())
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


def _build_index_batches(
    items: DataFrame, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one or more shards of items with their words and BM25-weighted terms. Each item's weights sum to one."""
    texts = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    ).distinct()
    tokenised = map_text_batches(
        texts, partial(_tokenise_items, term_words=search.term_words), _ITEMS_SCHEMA
    )
    tokenised, metrics = materialize_with_metrics(
        tokenised.filter("size(terms) > 0").withColumn(
            "item", F.monotonically_increasing_id()
        ),
        items=F.count("*"),
        mean_terms=F.avg(F.size("terms")),
        words=F.sum(F.size("words")),
    )

    postings = tokenised.select(
        "item", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    postings = postings.groupBy("item", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    idf = F.log1p((metrics["items"] - F.count("*") + 0.5) / (F.count("*") + 0.5))
    length_norm = search.k1 * (
        1 - search.b + search.b * F.col("length") / (metrics["mean_terms"] or 1)
    )
    weight = (
        F.col("rarity")
        * F.col("frequency")
        * (search.k1 + 1)
        / (F.col("frequency") + length_norm)
    )
    weighted_items = materialize(
        postings.join(postings.groupBy("term").agg(idf.alias("rarity")), "term")
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("term", weight.alias("weight"))).alias("postings"),
            F.sum(weight).alias("own"),
        )
        .join(tokenised.drop("terms"), "item")
        .withColumn(
            "weights",
            F.transform("postings.weight", lambda weight: weight / F.col("own")),
        )
        .select(
            "item",
            "item_id",
            "question_words",
            "words",
            "weights",
            F.col("postings.term").alias("terms"),
        )
    )

    num_shards = max(math.ceil((metrics["words"] or 0) / search.index_words), 1)
    for shard_id in range(num_shards):
        shard = weighted_items.filter(
            F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
        )
        if (
            num_shards > 1
            and (shard.agg(F.sum(F.size("words"))).first()[0] or 0)
            > 4 * search.index_words
        ):
            raise DataError(
                "some benchmark items are too long for parts of this size; raise index_words"
            )
        table = shard.toArrow()
        yield pa.record_batch(
            [column.combine_chunks() for column in table.columns],
            names=table.column_names,
        )


def _tokenise_items(
    batches: Iterable[pa.RecordBatch], term_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        interleave_order = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
        texts = pa.concat_arrays([batch["question"], batch["answer"]]).take(
            interleave_order
        )
        words, offsets = hash_words(texts, drop_punctuation=True)
        terms, term_offsets = hash_ngrams_per_text(words, offsets[::2], term_words)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "question_words": np.diff(offsets)[::2],
                "words": arrays.to_list_array(words.view(np.int64), offsets[::2]),
                "terms": arrays.to_list_array(terms.view(np.int64), term_offsets),
            }
        )


def _scan(
    batches: Iterable[pa.RecordBatch], part: Broadcast, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    items = part.value
    terms, term_offsets = arrays.flatten_lists(items["terms"])
    terms = terms.view(np.uint64)
    weights = arrays.flatten_lists(items["weights"])[0]
    bm25_index = InvertedIndex(
        terms, arrays.offsets_to_segment_ids(term_offsets), weights
    )
    item_words, item_offsets = arrays.flatten_lists(items["words"])
    ngrams, ngram_offsets = hash_ngrams_per_text(
        item_words.view(np.uint64), item_offsets, search.run_words
    )
    ngram_index = InvertedIndex(
        ngrams, arrays.offsets_to_segment_ids(ngram_offsets), np.ones(len(ngrams))
    )
    item_ids = items["item_id"].to_pylist()
    answer_starts = item_offsets[:-1] + items["question_words"].to_numpy()
    stride = int(np.diff(item_offsets).max(initial=search.min_stride))

    for batch in arrays.slice_batches(batches):
        words, offsets = hash_words(batch["text"], drop_punctuation=True)
        row_indices, starts, ends = _split_passages(offsets, stride)
        scores = _retrieve_candidates(
            bm25_index, words, starts, ends, search.term_words, search.min_score
        )
        ngram_matches = _retrieve_candidates(
            ngram_index, words, starts, ends, search.run_words, 1
        ).keys()
        for passage, item in ngram_matches - scores.keys():
            term_slice = slice(term_offsets[item], term_offsets[item + 1])
            in_passage = np.isin(
                terms[term_slice],
                hash_ngrams(words[starts[passage] : ends[passage]], search.term_words),
            )
            scores[passage, item] = float(weights[term_slice][in_passage].sum())

        best_leaks = [{} for _ in range(len(batch))]
        for (passage, item), score in scores.items():
            question = item_words[item_offsets[item] : answer_starts[item]].view(
                np.uint64
            )
            answer = item_words[answer_starts[item] : item_offsets[item + 1]].view(
                np.uint64
            )
            has_ngram_match = (passage, item) in ngram_matches
            if overlaps := _verify_leak(
                words[starts[passage] : ends[passage]],
                question,
                answer,
                has_ngram_match,
                search,
            ):
                leak, row_leaks = (item_ids[item], score, *overlaps), best_leaks[
                    row_indices[passage]
                ]
                row_leaks[item] = max(row_leaks.get(item, leak), leak)
        leaks = pa.array(
            [list(row_leaks.values()) for row_leaks in best_leaks],
            pa.list_(_LEAK_ARROW_TYPE),
        )
        yield pa.record_batch(
            {DOC_KEY: batch[DOC_KEY], "doc_id": batch["doc_id"], "leaks": leaks}
        )


def _split_passages(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into overlapping passages and return the row index and start and end word offsets of each.

    Any ``stride`` consecutive words of a text are fully contained in at least one passage.
    """
    passage_counts = np.maximum((np.diff(offsets) - 1) // stride, 1)
    row_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = offsets[row_indices] + arrays.concat_ranges(0, passage_counts) * stride
    return (
        row_indices,
        starts,
        np.minimum(starts + 2 * stride, offsets[row_indices + 1]),
    )


def _retrieve_candidates(
    index: InvertedIndex,
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    threshold: float,
) -> dict[tuple[int, int], float]:
    """Search an index of ``width``-word terms and return scores of at least ``threshold`` by ``(passage, item)``."""
    positions, term_ids = index.look_up(hash_ngrams(words, width))
    term_starts = np.searchsorted(positions, starts)
    term_counts = np.maximum(
        np.searchsorted(positions, ends - width, "right") - term_starts, 0
    )
    query_ids = np.repeat(np.arange(len(starts)), term_counts)
    hits = index.search(
        query_ids, term_ids[arrays.concat_ranges(term_starts, term_counts)], threshold
    )
    return {(passage, item): score for passage, item, score in hits}


def _verify_leak(
    passage: np.ndarray,
    question: np.ndarray,
    answer: np.ndarray,
    has_ngram_match: bool,
    search: LeakSearchConfig,
) -> list[float | None]:
    """Return the question and answer overlaps if the match qualifies as a leak, otherwise an empty list."""
    parts = (question, answer)
    match_counts = [
        (
            _count_matched_words(part, passage, min(search.match_words, len(part)))
            if len(part)
            else 0
        )
        for part in parts
    ]
    meets_overlap = [
        count >= search.min_overlap * len(part)
        for count, part in zip(match_counts, parts)
    ]
    is_strong_match = [
        has_overlap and count >= search.min_matched_words
        for has_overlap, count in zip(meets_overlap, match_counts)
    ]
    if has_ngram_match or all(meets_overlap) or any(is_strong_match):
        return [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        ]
    return []


def _count_matched_words(part: np.ndarray, passage: np.ndarray, width: int) -> int:
    passage_ngrams = set(hash_ngrams(passage, width).tolist())
    starts = [
        start
        for start, ngram in enumerate(hash_ngrams(part, width).tolist())
        if ngram in passage_ngrams
    ]
    return len({start + offset for start in starts for offset in range(width)})
