"""Build the suffix array and permuted longest common prefix (PLCP) array of a single shard.

Uses SA-IS (Nong, Zhang and Chan, 2009) and irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
Induction passes are vectorized: each NumPy step processes a block of slots, stopping at the next empty one.
"""

from __future__ import annotations

import numpy as np

from meterlake.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges

_EMPTY_SLOT = -1
# Suffix 0 has no predecessor and induces nothing, so it serves as a placeholder in slots that a pass should skip.
_SKIP_BUCKET = 0


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in the suffix array, indexed by text position."""
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    # A value is reducible if its suffix pair is the previous position's pair shifted by one matching byte.
    # In that case PLCP[i] = PLCP[i - 1] - 1.
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        data[:-1] != data.take(predecessors[:-1], mode="clip")
    )
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[positions] = positions + _compute_lcp_lengths(
        data, positions, predecessors[positions]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Run SA-IS on a text that ends with a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    order = _induce_sort(
        symbols, is_s_type, lms_positions[np.argsort(symbols[lms_positions])]
    )
    ranks = _rank_lms_substrings(
        symbols, lms_positions, np.cumsum(is_lms)[order[is_lms[order]]] - 1
    )
    lms_order = (
        np.argsort(ranks) if ranks.max() + 1 == len(ranks) else _sort_suffixes(ranks)
    )
    return _induce_sort(symbols, is_s_type, lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has the type of its last position."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _induce_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) ones, sorted by at least their first symbol."""
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    heads = bucket_offsets[:-1]
    tails = bucket_offsets[1:]
    is_l_type_slot = np.zeros(len(symbols), bool)
    is_l_type_slot[
        concat_ranges(heads, np.bincount(symbols[~is_s_type], minlength=len(heads)))
    ] = True

    order = np.where(is_l_type_slot, _EMPTY_SLOT, _SKIP_BUCKET)
    lms_counts = np.bincount(symbols[lms_suffixes], minlength=len(heads))
    order[concat_ranges(tails - lms_counts, lms_counts)] = lms_suffixes
    _induce_pass(order, np.append(0, symbols * ~is_s_type), heads.copy())
    order[1:][~is_l_type_slot[1:]] = _EMPTY_SLOT
    _induce_pass(order[::-1], np.append(0, symbols * is_s_type), len(symbols) - tails)
    return order


def _induce_pass(
    order: np.ndarray, preceding_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``order`` and, for each suffix ``i``, write ``i - 1`` at the head of its bucket, skipping bucket zero."""
    cursor, block_size = 0, 64
    while cursor < len(order):
        block = order[cursor : cursor + block_size]
        min_idx = block.argmin()
        if block[min_idx] == _EMPTY_SLOT:
            block = block[:min_idx]
        cursor = cursor + len(block)
        block_size = 2 * len(block) + block_size // 2 + 64

        buckets = preceding_buckets[block]
        inducing_indices = buckets.nonzero()[0]
        if len(inducing_indices):
            sort_keys = buckets[inducing_indices] << 32 | inducing_indices
            sort_keys.sort()
            buckets = sort_keys >> 32
            slots = (
                heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
            )
            order[slots] = block[sort_keys & 0xFFFFFFFF] - 1
            heads[buckets] = slots + 1


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the dense rank of each LMS substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    is_distinct = np.ones(len(starts), bool)
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    if len(same_length):
        positions = concat_ranges(starts[same_length], lengths[same_length])
        mismatches = (
            symbols[positions]
            != symbols[
                positions
                + np.repeat(
                    starts[same_length - 1] - starts[same_length], lengths[same_length]
                )
            ]
        )
        is_distinct[same_length] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[same_length])[:-1]
        )
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = np.cumsum(is_distinct) - 1
    return ranks


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8-byte words in larger chunks as fewer pairs remain."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(1 + 4096 // len(active))
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, len(data))]
            for starts in (left, right)
        )
        mismatches = (left_words ^ right_words).view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = ~mismatches[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(all_equal, mismatches.shape[1], first_mismatch)
        active = active[all_equal & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
