"""Inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries."""

from __future__ import annotations

import numpy as np

from meterlake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

POSTINGS_PER_BLOCK = 16
# Upper bounds and scores sum floats in different orders, so bound checks must allow for rounding error.
_SCORE_TOLERANCE = 1e-6
_FILTER_SLOTS_PER_TERM = 32


class InvertedIndex:
    """Posting lists over zero-based item ids, with the maximum weight of each list and each block.

    All lists share one array sorted by term and item, so a single vectorized binary search advances any number of
    cursors. Each list ends with a zero-weight sentinel posting whose item id is one past the last item.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ) -> None:
        self.vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self.past_items = int(items.max(initial=-1)) + 1
        self.stride = self.past_items + 1
        sentinel_keys = np.arange(len(self.vocabulary)) * self.stride + self.past_items
        keys = np.concatenate([term_ids * self.stride + items, sentinel_keys])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = np.concatenate([weights, np.zeros(len(sentinel_keys))])[order]
        self.items = self.keys % self.stride

        lengths = np.bincount(term_ids) + 1
        self.list_starts = lengths_to_offsets(lengths)[:-1]
        self.list_maxima = np.maximum.reduceat(self.weights, self.list_starts)
        block_starts = np.flatnonzero(
            (concat_ranges(0, lengths) % block_size == 0)
            | (self.items == self.past_items)
        )
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.block_last_keys = np.maximum.reduceat(self.keys, block_starts)

        self.may_hold = np.zeros(
            1 << (len(self.vocabulary) * _FILTER_SLOTS_PER_TERM).bit_length(), bool
        )
        self.may_hold[self._filter_slots(self.vocabulary)] = True

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the indexed hashes in ``terms`` and their vocabulary ids."""
        positions = np.flatnonzero(self.may_hold[self._filter_slots(terms)])
        term_ids = np.minimum(
            np.searchsorted(self.vocabulary, terms[positions]), len(self.vocabulary) - 1
        )
        is_indexed = self.vocabulary[term_ids] == terms[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, item, score)`` whose score is at least ``threshold``.

        ``query_ids`` and ``terms`` are parallel arrays of query ids and vocabulary ids; duplicate pairs count once.
        The score is the sum of the item's weights for the query's terms.
        """
        pairs = np.sort(query_ids << 32 | terms)
        pairs = pairs[run_start_mask(pairs)]
        query_ids, terms = pairs >> 32, pairs & 0xFFFFFFFF
        cursors, results = self.list_starts[terms], []
        while len(cursors):
            order = np.argsort(query_ids * self.stride + self.items[cursors])
            query_ids = query_ids[order]
            terms = terms[order]
            cursors = cursors[order]
            items = self.items[cursors]
            base_keys = terms * self.stride
            is_query_start = run_start_mask(query_ids)
            query_starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            upper_bounds = np.cumsum(self.list_maxima[terms])
            upper_bounds -= (
                upper_bounds[query_starts] - self.list_maxima[terms[query_starts]]
            )[query_idx]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds >= threshold - _SCORE_TOLERANCE, items, self.past_items
                ),
                query_starts,
            )
            is_leading = items <= pivots[query_idx]

            # If the block maxima at the pivot sum to less than the threshold, no item can match until one of those
            # blocks ends or the next list's cursor is reached.
            blocks = np.searchsorted(
                self.block_last_keys, base_keys + pivots[query_idx]
            )
            is_candidate = (
                np.add.reduceat(self.block_maxima[blocks] * is_leading, query_starts)
                >= threshold - _SCORE_TOLERANCE
            )
            skip_targets = np.minimum.reduceat(
                np.where(
                    is_leading, self.block_last_keys[blocks] - base_keys + 1, items
                ),
                query_starts,
            )

            is_aligned = is_candidate & (items[query_starts] == pivots)
            scores = np.add.reduceat(self.weights[cursors] * is_leading, query_starts)
            hits = np.flatnonzero(is_aligned & (scores >= threshold))
            results += zip(
                query_ids[query_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            targets = np.minimum(
                np.where(is_candidate, pivots + is_aligned, skip_targets),
                self.past_items,
            )
            cursors[is_leading] = np.searchsorted(
                self.keys, (base_keys + targets[query_idx])[is_leading]
            )
            is_active = self.items[cursors] < self.past_items
            query_ids = query_ids[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
        return results

    def _filter_slots(self, terms: np.ndarray) -> np.ndarray:
        return (terms & (len(self.may_hold) - 1)).view(np.int64)
