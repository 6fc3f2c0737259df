"""Word shingle sets, MinHash signatures, and exact pairwise Jaccard comparison of blocks of sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meterlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    salted_hash,
)
from meterlake.llm.words import hash_ngrams_per_text, hash_words

NUM_MINHASH_TOKENS = 128
_EMPTY_BIN_SENTINEL = 2**64 - 1
_MAX_MATRIX_CELLS = 2**22


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the set offsets.

    A text with fewer than ``width`` words produces a single shingle of all its words. A text with no words produces
    none.
    """
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingles, offsets = hash_ngrams_per_text(
        padded, lengths_to_offsets(lengths + padding), width
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles) | run_start_mask(
        offsets_to_segment_ids(offsets)
    )
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of ``NUM_MINHASH_TOKENS`` 16-bit tokens per set.

    Two sets match on a token with probability equal to their Jaccard index. Shingles are partitioned into one bin per
    token, and each bin contributes its minimum (one-permutation hashing). An empty bin uses the minimum of the whole
    set under a bin-specific hash.
    """
    sizes = np.diff(offsets)
    tokens = np.full(len(sizes) * NUM_MINHASH_TOKENS, _EMPTY_BIN_SENTINEL, np.uint64)
    np.minimum.at(
        tokens,
        offsets_to_segment_ids(offsets) * NUM_MINHASH_TOKENS
        + (shingles % NUM_MINHASH_TOKENS).view(np.int64),
        shingles,
    )
    set_ids, empty_bins = np.divmod(
        np.flatnonzero(
            (tokens == _EMPTY_BIN_SENTINEL) & np.repeat(sizes > 0, NUM_MINHASH_TOKENS)
        ),
        NUM_MINHASH_TOKENS,
    )
    if len(set_ids):
        rehashed = salted_hash(
            shingles[concat_ranges(offsets[set_ids], sizes[set_ids])],
            np.repeat(empty_bins, sizes[set_ids]),
        )
        tokens[set_ids * NUM_MINHASH_TOKENS + empty_bins] = np.minimum.reduceat(
            rehashed, lengths_to_offsets(sizes[set_ids])[:-1]
        )
    return (tokens >> 8).astype(np.uint16)


def build_adjacency_matrix(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a square boolean matrix marking pairs of sets with a Jaccard index of at least ``threshold``.

    The diagonal is false. Intersection sizes are the product of the incidence matrix and its transpose, restricted to
    shingles that occur in more than one set.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    block_width = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        start, end = np.searchsorted(columns, [block_start, block_start + block_width])
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - block_start + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - block_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections) >= threshold


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(is_unvisited):
        frontier = [root] if is_unvisited[root] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
