"""Best-fit packing of documents into training sequences, separating duplicates and documents from the same source.

A document is split only if it is longer than a sequence, into full-length chunks and a remainder. Documents are
hash-partitioned into groups of bounded size, which spreads a hot source or cluster evenly across groups, and each task
packs one group at a time. Only lengths and labels are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.documents import (
    DOC_KEY,
    doc_id,
    document_key,
    map_text_batches,
    sanitize_text,
)
from meterlake.llm.jaccard_join import ChosenPathConfig, find_near_duplicate_classes
from meterlake.llm.joins import materialize_join_side
from meterlake.llm.tokenizing import Vocabulary
from meterlake.operators.numbering import expand_copies
from meterlake.operators.ordering import histogram
from meterlake.sources.scratch import materialize_with_metrics

_LENGTHS_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
_PIECES_SCHEMA = f"{_LENGTHS_SCHEMA}, token_start long, bin_id long, bin_offset long"
_BINS_PER_GROUP = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: a bin holds up to ``capacity`` tokens, ``max_per_source`` chunks per source and one per cluster."""

    capacity: int = 2048
    max_per_source: int = 2
    group_documents: int = 8192

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.group_documents) < 1:
            raise ValueError("all packing limits are positive")


def compute_token_lengths(
    docs: DataFrame, vocabulary: Vocabulary, cluster_column: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, duplicate ``cluster`` and ``n_tokens``, including the end-of-text token.

    ``cluster_column`` names an integer column such as a near-duplicate class. If it is omitted, identical texts form a
    cluster. A null text is treated as empty and therefore has one token.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lengths in vocabulary.count(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(lengths)
            )

    cluster = (
        F.col(cluster_column).cast("long")
        if cluster_column
        else F.xxhash64(sanitize_text())
    )
    texts = docs.select(
        doc_id(),
        F.col("source").cast("string"),
        cluster.alias("cluster"),
        sanitize_text(),
    )
    return map_text_batches(texts, count_tokens, _LENGTHS_SCHEMA)


def compute_clustered_token_lengths(
    docs: DataFrame,
    vocabulary: Vocabulary,
    search: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Run ``compute_token_lengths`` with the near-duplicate class id as the ``cluster`` of exact and near duplicates.

    Other rows use a hash of their text. Classes with only null ids form a single cluster. The classes are joined to
    the lengths to avoid shuffling the texts.
    """
    duplicates = find_near_duplicate_classes(docs, search).filter("n_links > 0")
    class_id = F.min(F.coalesce("class_id", f"{DOC_KEY}.id")).alias("class_id")
    classes = materialize_join_side(
        duplicates.groupBy(F.col(f"{DOC_KEY}.variant").alias("cluster")).agg(class_id)
    )
    lengths = compute_token_lengths(
        docs.withColumn("cluster", document_key()["variant"]), vocabulary, "cluster"
    )
    cluster = F.coalesce("class_id", "cluster").alias("cluster")
    return lengths.join(classes, "cluster", "left").select(
        "doc_id", "source", cluster, "n_tokens"
    )


def pack_documents(
    lengths: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack the output of ``compute_token_lengths`` into bins, returning one row per document chunk.

    A chunk covers ``n_tokens`` tokens from ``token_start`` and is placed at ``bin_offset`` in bin ``bin_id``. Bin ids
    are unique but not contiguous. Every token is placed exactly once, and the result is independent of input order
    and partitioning.

    Ties in length are broken by id. A null source or cluster never conflicts, null ids are preserved, and duplicate
    rows are each packed. Rows with a null or zero length produce no chunks. Other columns are ignored, and empty input
    produces empty output.
    """
    columns = [
        doc_id(),
        F.col("source").cast("string"),
        F.col("cluster").cast("long"),
        F.col("n_tokens").cast("long"),
    ]
    non_empty_df = lengths.select(*columns).filter("n_tokens > 0")
    row_counts, metrics = materialize_with_metrics(
        histogram(non_empty_df, non_empty_df.columns), documents=F.sum("copies")
    )
    num_groups = max(math.ceil((metrics["documents"] or 0) / config.group_documents), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                (name, "ascending")
                for name in ("doc_id", "source", "cluster", "n_tokens")
            ]
        )
        doc_lengths = group["n_tokens"].to_numpy()
        chunk_counts = -(-doc_lengths // config.capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        starts = arrays.concat_ranges(0, chunk_counts) * config.capacity
        sizes = np.minimum(doc_lengths[doc_indices] - starts, config.capacity)

        order = np.argsort(-sizes, kind="stable")
        chunks = group.take(doc_indices[order])
        bins, offsets = pack_best_fit(
            sizes[order].tolist(),
            _assign_label_bits(chunks["source"]),
            _assign_label_bits(chunks["cluster"]),
            config,
        )
        labels = {name: chunks[name] for name in ("doc_id", "source", "cluster")}
        bin_ids = group["group"][0].as_py() * _BINS_PER_GROUP + np.array(bins)
        return pa.table(
            labels
            | {
                "n_tokens": sizes[order],
                "token_start": starts[order],
                "bin_id": bin_ids,
                "bin_offset": offsets,
            }
        )

    partitioned_df = expand_copies(row_counts, "copy").withColumn(
        "group", F.pmod(F.xxhash64("*"), F.lit(num_groups))
    )
    return partitioned_df.groupBy("group").applyInArrow(pack_group, _PIECES_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Iterable[int],
    clusters: Iterable[int],
    config: PackingConfig,
) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest compatible bin that fits it. Return the bin numbers and offsets.

    An item's source and cluster are each a single-bit mask, or zero for none. Bins are indexed by free space, and a
    bitmap tracks which amounts of free space exist, so the next larger amount can be found with a shift. Ties go to
    the bin that reached that amount of free space first.
    """
    bins_by_space: dict[int, dict[int, _Bin]] = defaultdict(dict)
    space_bitmap = 0
    num_bins = 0
    bin_numbers = []
    offsets = []
    for size, source, cluster in zip(sizes, sources, clusters):
        best_bin, free_space = None, size - 1
        while best_bin is None and (higher_bits := space_bitmap >> (free_space + 1)):
            free_space += (higher_bits & -higher_bits).bit_length()
            best_bin = next(
                (
                    candidate
                    for candidate in bins_by_space[free_space].values()
                    if candidate.admits(source, cluster)
                ),
                None,
            )
        if best_bin is None:
            best_bin, free_space, num_bins = (
                _Bin(num_bins, [0] * config.max_per_source),
                config.capacity,
                num_bins + 1,
            )
        else:
            del bins_by_space[free_space][best_bin.number]
            if not bins_by_space[free_space]:
                space_bitmap ^= 1 << free_space

        bin_numbers.append(best_bin.number)
        offsets.append(config.capacity - free_space)
        if remaining := free_space - size:
            best_bin.add(source, cluster)
            bins_by_space[remaining][best_bin.number] = best_bin
            space_bitmap |= 1 << remaining
    return bin_numbers, offsets


@dataclass
class _Bin:
    """An open bin. ``sources[n]`` is the bitmap of sources with more than ``n`` chunks in the bin."""

    number: int
    sources: list[int]
    clusters: int = 0

    def admits(self, source: int, cluster: int) -> bool:
        return not (self.sources[-1] & source or self.clusters & cluster)

    def add(self, source: int, cluster: int) -> None:
        self.sources[
            next(n for n, bitmap in enumerate(self.sources) if not bitmap & source)
        ] |= source
        self.clusters |= cluster


def _assign_label_bits(labels: pa.ChunkedArray) -> Iterator[int]:
    """Map each label shared by multiple items to a distinct bit, and unique or null labels to zero."""
    label_codes = (
        labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    is_shared = np.bincount(label_codes) > 1
    is_shared[0] = False
    return (
        1 << bit_position >> 1
        for bit_position in (np.cumsum(is_shared) * is_shared)[label_codes].tolist()
    )
