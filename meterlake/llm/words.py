"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    salted_hash,
    find_true_runs,
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead byte to sequence length, for punctuation and symbols in U+0080 to U+00BF and U+2000 to U+2FFF.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}


def hash_words(
    texts: pa.Array, drop_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the hashes of all lowercased words, and each text's offset into it.

    Words are split on ASCII whitespace, and also on punctuation if ``drop_punctuation`` is set.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (
        _is_letter(data)
        if drop_punctuation
        else (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    starts, ends = find_true_runs(word_mask, offsets)
    return span_hashes(data, starts, ends - starts), np.searchsorted(starts, offsets)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words, indexed by the position of its first word."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for position in range(width):
        ngram_hashes *= np.uint64(GOLDEN_GAMMA)
        ngram_hashes += word_hashes[position : position + num_ngrams]
    return mix64(ngram_hashes)


def hash_ngrams_per_text(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams that do not cross a text boundary, and each text's offset into them."""
    ngram_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return hash_ngrams(word_hashes, width)[
        concat_ranges(offsets[:-1], ngram_counts)
    ], lengths_to_offsets(ngram_counts)


def _is_letter(data: np.ndarray) -> np.ndarray:
    is_letter = _IS_WORD_BYTE.take(data)
    for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return is_letter


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in a single chunk."""
    windows = sliding_uint64(data)

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return windows[positions] << (64 - 8 * np.minimum(remaining_bytes, 8)).astype(
            np.uint64
        )

    hashes = salted_hash(read_chunks(starts, lengths), lengths)
    long_span_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_span_indices] - 1) // 8
    span_indices = np.repeat(long_span_indices, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        span_indices,
        salted_hash(
            read_chunks(
                starts[span_indices] + chunk_offsets,
                lengths[span_indices] - chunk_offsets,
            ),
            -chunk_offsets,
        ),
    )
    return hashes
