"""Exact substring deduplication using suffix arrays over shards of bounded size.

A *window* is any ``length`` consecutive bytes of a document. Its *anchor* (minimizer) is its ``ANCHOR_BYTES``-byte
substring with the smallest hash, and consecutive windows that share an anchor form a *piece*. Identical windows have
identical anchors, so:

1. A piece whose anchor is unique contains no duplicates. Only anchors are shuffled to determine this.
2. All remaining pieces of an anchor are assigned to one group, keyed by one of the text regions containing the anchor.
   Adjacent pieces usually get the same group key and are shuffled as one contiguous range (a *stretch*).
3. The pieces of a skewed (high-frequency) anchor are deduplicated. While a group is still too large, its windows are
   split in half and regrouped by the longer substring shared by all windows in each half.
4. Whole groups are concatenated into shards, and each shard's suffix array identifies its duplicate windows.

Every window belongs to one piece and identical windows are always colocated, so the result matches that of a single
suffix array over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    select_keyed_text,
    map_text_batches,
)
from meterlake.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from meterlake.llm.joins import materialize_join_side
from meterlake.operators.combine import union_all
from meterlake.session import get_shuffle_partitions
from meterlake.sources.scratch import materialize, materialize_with_metrics

ANCHOR_BYTES = 64
_HASH_MULTIPLIER = 0x9E3779B1
_PIECES_SCHEMA = f"{DOC_KEY_FIELD}, anchor long, start int, end int, slot int"
_SPANS_SCHEMA = f"{DOC_KEY_FIELD}, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound per-task memory. They do not affect the result."""

    region_bytes: int = 8 * 1024
    crowded_pieces: int = 32
    group_pieces: int = 1024
    shard_bytes: int = 512 * 1024


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove all occurrences, including the first, of every ``length``-byte substring that appears more than once.

    Returns one row per input row with ``doc_id``, the UTF-8 text size ``n_bytes``, the maximal removed ``spans``
    (end-exclusive), and the remaining bytes in ``kept``. ``kept`` is binary because a span can end inside a multi-byte
    character. Matches may overlap but never cross document boundaries.

    Null text is treated as empty. Duplicate rows match each other, and all of them are returned. Null ids are
    preserved, other columns are ignored, and empty input produces empty output. Per-task memory is bounded by one
    shard or one text, whichever is larger.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = select_keyed_text(docs).withColumn("text", F.col("text").cast("binary"))
    pieces = materialize(
        map_text_batches(
            texts.drop("doc_id"),
            partial(_split_into_pieces, length=length),
            _PIECES_SCHEMA,
        )
    )

    candidate_ranges = materialize_join_side(
        _collect_candidate_ranges(pieces.filter("anchor IS NOT NULL"), length, sharding)
    )
    range_text = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    candidates = materialize(
        texts.join(candidate_ranges, DOC_KEY)
        .select(DOC_KEY, "text", F.inline("stretches"))
        .withColumn("text", range_text)
    )
    distinct_dfs, duplicate_dfs = _deduplicate_skewed_pieces(
        candidates.filter("slot IS NOT NULL"), length, sharding
    )

    grouped = (
        union_all([candidates.filter("slot IS NULL"), *distinct_dfs])
        .select(DOC_KEY, "group", "start", "text")
        .repartition(get_shuffle_partitions(docs.sparkSession), "group")
        .sortWithinPartitions("group")
    )
    duplicate_spans = map_text_batches(
        grouped,
        partial(_find_duplicate_spans, length=length, shard_bytes=sharding.shard_bytes),
        _SPANS_SCHEMA,
    )
    spans = union_all(
        df.select(DOC_KEY, "start", "end")
        for df in [duplicate_spans, pieces.filter("anchor IS NULL"), *duplicate_dfs]
    )
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return map_text_batches(
        texts.join(materialize_join_side(spans_by_doc), DOC_KEY, "left").drop(DOC_KEY),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _get_anchor_width(length: int) -> int:
    return min(ANCHOR_BYTES, 1 << (max(length // 2, 1).bit_length() - 1))


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's ``anchor``, its ``start`` and ``end`` byte offsets, and the ``slot`` of its first window.

    Slot 0 is the window that ends with the anchor. Periodic text produces runs of identical pieces. Only the first
    piece of a run is kept, and the whole run is emitted as one span with a null anchor.
    """
    width = _get_anchor_width(length)
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        has_window = np.diff(offsets) >= length
        if not has_window.any():
            continue
        anchor_positions = _sliding_argmin(
            _rolling_hashes(data, width), length - width + 1
        )
        is_piece_start = arrays.run_start_mask(anchor_positions)
        is_piece_start[offsets[:-1][has_window]] = True
        starts = np.flatnonzero(is_piece_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchor_positions)) + length - 1, offsets[rows + 1]
        )
        rows, starts, ends = (
            values[ends - starts >= length] for values in (rows, starts, ends)
        )

        raw_bytes = data.tobytes()
        equals_previous = np.append(
            False, (np.diff(rows) == 0) & (np.diff(starts) == np.diff(ends))
        )
        for i in np.flatnonzero(equals_previous):
            equals_previous[i] = (
                raw_bytes[starts[i] : ends[i]] == raw_bytes[starts[i - 1] : ends[i - 1]]
            )
        run_start_indices = np.flatnonzero(~equals_previous)
        run_ends = np.maximum.reduceat(ends, run_start_indices)
        rows, starts, ends = (
            rows[run_start_indices],
            starts[run_start_indices],
            ends[run_start_indices],
        )

        anchor_hashes = [
            xxhash.xxh3_64_intdigest(raw_bytes[pos : pos + width])
            for pos in anchor_positions[starts].tolist()
        ]
        piece_columns = {
            DOC_KEY: batch[DOC_KEY].take(rows),
            "anchor": np.array(anchor_hashes, np.uint64).view(np.int64),
            "start": (starts - offsets[rows]).astype(np.int32),
            "end": (ends - offsets[rows]).astype(np.int32),
            "slot": (length - width - (anchor_positions[starts] - starts)).astype(
                np.int32
            ),
        }
        yield pa.record_batch(piece_columns)
        if (run_ends > ends).any():
            run_columns = {
                "anchor": pa.nulls(len(rows), pa.int64()),
                "end": (run_ends - offsets[rows]).astype(np.int32),
            }
            yield pa.record_batch(piece_columns | run_columns).filter(run_ends > ends)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring by repeated doubling. ``width`` must be a power of two."""
    hashes, covered = data.astype(np.uint32), 1
    while covered < width:
        hashes = (hashes[:-covered] ^ (hashes[:-covered] >> 15)) * np.uint32(
            _HASH_MULTIPLIER
        ) + hashes[covered:]
        covered *= 2
    return hashes * np.uint32(_HASH_MULTIPLIER)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes."""
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _collect_candidate_ranges(
    pieces: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Collect each document's candidate byte ranges and their group keys into ``stretches``.

    ``slot`` is non-null only for ranges with a skewed anchor.
    """
    region_key = F.xxhash64(DOC_KEY, F.floor(F.col("start") / sharding.region_bytes))
    anchor_stats = pieces.groupBy("anchor").agg(
        F.count("*").alias("count"), F.min(region_key).alias("home")
    )
    is_skewed = F.col("count") > sharding.crowded_pieces
    candidate_pieces = pieces.join(
        materialize_join_side(anchor_stats.filter("count > 1")), "anchor"
    ).withColumns(
        {
            "group": F.when(is_skewed, F.col("anchor")).otherwise(F.col("home")),
            "slot": F.when(is_skewed, F.col("slot")),
        }
    )

    doc_window = Window.partitionBy(DOC_KEY).orderBy("start")
    extends_previous = (F.lag("group").over(doc_window) == F.col("group")) & (
        F.lag("end").over(doc_window) - length + 1 == F.col("start")
    )
    return (
        candidate_pieces.select(DOC_KEY, "group", "start", "end", "slot")
        .distinct()
        .withColumn(
            "opens", F.when(F.isnull("slot") & extends_previous, 0).otherwise(1)
        )
        .withColumn("stretch", F.sum("opens").over(doc_window))
        .groupBy(DOC_KEY, "stretch", "group", "slot")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(DOC_KEY)
        .agg(
            F.collect_list(F.struct("group", "start", "end", "slot")).alias("stretches")
        )
    )


def _deduplicate_skewed_pieces(
    pieces: DataFrame, length: int, sharding: ShardingConfig
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the distinct pieces of skewed anchors in size-bounded groups, and the pieces with an exact duplicate."""
    distinct_dfs, duplicate_dfs = [], []
    slots_per_range = 1 << (length - _get_anchor_width(length)).bit_length()
    while True:
        distinct_pieces = materialize(
            pieces.groupBy("group", "slot", "text")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct(DOC_KEY, "start")).alias("place"),
            )
            .select("group", "slot", "text", "copies", "place.*")
        )
        duplicate_dfs.append(
            pieces.join(
                distinct_pieces.filter("copies = 1"), [DOC_KEY, "start"], "left_anti"
            )
        )
        group_sizes, metrics = materialize_with_metrics(
            distinct_pieces.groupBy("group").count().filter("count > 1"),
            largest=F.max("count"),
        )
        is_oversized = F.col("count") > sharding.group_pieces
        distinct_dfs.append(
            distinct_pieces.join(
                group_sizes.filter(~is_oversized), "group", "left_semi"
            )
        )
        if slots_per_range == 1 or (metrics["largest"] or 0) <= sharding.group_pieces:
            return distinct_dfs, duplicate_dfs
        slots_per_range //= 2
        pieces = _split_by_slot_range(
            distinct_pieces.join(
                group_sizes.filter(is_oversized), "group", "left_semi"
            ),
            slots_per_range,
            length,
        )


def _split_by_slot_range(
    pieces: DataFrame, slots_per_range: int, length: int
) -> DataFrame:
    """Split each piece's windows into slot ranges and regroup them by the bytes common to all windows in a range."""
    slot, low = F.col("slot"), F.col("low")
    last_slot = slot + F.length("text") - length
    high = F.least(low + slots_per_range - 1, F.lit(length - _get_anchor_width(length)))
    first = F.greatest(slot, low)
    last = F.least(last_slot, high)

    def slice_text(start_slot: Column, end_slot: Column) -> Column:
        return F.substring(
            "text", start_slot - slot + 1, end_slot + length - start_slot
        )

    return pieces.withColumn(
        "low",
        F.explode(
            F.sequence(slot - slot % slots_per_range, last_slot, F.lit(slots_per_range))
        ),
    ).select(
        DOC_KEY,
        F.xxhash64("group", low, slice_text(high, low)).alias("group"),
        (F.col("start") + first - slot).alias("start"),
        (F.col("start") + last - slot + length).alias("end"),
        first.alias("slot"),
        slice_text(first, last).alias("text"),
    )


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in _rebatch_into_shards(batches, shard_bytes):
        data, offsets = arrays.flatten_bytes(shard["text"])
        is_window_start = np.ones(len(data), bool)
        is_window_start[offsets[1:, None] - np.arange(1, length)] = False

        suffix_array = build_suffix_array(data)
        # Suffixes that share a ``length``-byte prefix are adjacent in the suffix array and get the same class id.
        class_ids = np.cumsum(
            compute_permuted_lcp(data, suffix_array)[suffix_array] < length
        )[is_window_start[suffix_array]]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffix_array[is_window_start[suffix_array]]] = (
            np.bincount(class_ids)[class_ids] > 1
        )

        starts, ends = arrays.find_true_runs(is_duplicate, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[rows] - offsets[rows]
        starts = (starts + shift).astype(np.int32)
        ends = (ends + shift + length - 1).astype(np.int32)
        yield pa.record_batch(
            {DOC_KEY: shard[DOC_KEY].take(rows), "start": starts, "end": ends}
        )


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by group into shards, ending each at the first group boundary at or after ``shard_bytes``."""
    buffer, buffered_bytes, last_group = [], 0, None
    for batch in batches:
        groups = batch["group"].to_numpy()
        offsets = arrays.flatten_bytes(batch["text"])[1]
        group_starts = np.flatnonzero(arrays.run_start_mask(groups))
        for start, end in zip(group_starts, [*group_starts[1:], len(batch)]):
            if buffered_bytes >= shard_bytes and groups[start] != last_group:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            buffered_bytes = buffered_bytes + offsets[end] - offsets[start]
            last_group = groups[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        spans = batch["spans"].flatten()
        shift = np.repeat(
            offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        is_removed = np.zeros(len(data), bool)
        for start, end in zip(
            spans.field("start").to_numpy() + shift,
            spans.field("end").to_numpy() + shift,
        ):
            is_removed[start:end] = True

        starts, ends = arrays.find_true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        shift = offsets[arrays.offsets_to_segment_ids(span_offsets)]
        bounds = [(starts - shift).astype(np.int32), (ends - shift).astype(np.int32)]
        removed_before = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(
                    pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
                ),
                "kept": arrays.to_binary_array(
                    data[~is_removed], offsets - removed_before
                ),
            }
        )
