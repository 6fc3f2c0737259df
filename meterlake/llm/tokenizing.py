"""Text tokenization with the ``tokenizers`` library, using a per-task cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm import arrays
from meterlake.llm.words import span_hashes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 1024 * 1024
MAX_CACHE_BYTES = 24 * 1024 * 1024
_UNCACHED_BATCH_BYTES = 256 * 1024
_WORD_ENDINGS = b",.\n"
# An optional leading space, then Latin-1 letters, visible ASCII except the apostrophe, and single line feeds. A
# byte-level pre-tokenizer splits such a word exactly where the byte class changes.
_PLAIN_WORD_PATTERN = r"^ ?(?:[!-&(-~À-ÖØ-öø-ÿ]\n?)+$"
_BYTE_CLASSES = np.array(
    [
        (
            byte > 127 or chr(byte).isalpha(),
            chr(byte).isdigit(),
            byte == 0x0A,
            True,
        ).index(True)
        for byte in range(256)
    ],
    np.uint8,
)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)
# This byte never occurs in valid UTF-8, so a vocabulary trained on text has no merges that include it.
_SEPARATOR_BYTE = 0xFF
_PIECES_PER_CALL = 128
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to executors, and the end-of-document token id."""

    definition: str
    end_id: int
    largest_id: int
    is_word_wise: bool
    divider_id: int | None = None

    @staticmethod
    def load(path: str | None = None, end_id: int = 2) -> Vocabulary:
        """Load a tokenizer file, disabling truncation and padding.

        Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        settings = json.loads(file.read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        vocab = settings["model"]["vocab"]
        added_ids = (token["id"] for token in settings.get("added_tokens", ()))
        largest_id = max(
            end_id,
            *added_ids,
            *(vocab.values() if isinstance(vocab, dict) else range(len(vocab))),
        )
        return Vocabulary(
            json.dumps(settings),
            end_id,
            largest_id,
            _supports_word_splitting(settings),
            _get_separator_id(settings),
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with the flattened token ids of its ``text`` column and each text's offset into them.

        The ids match the library's encoding of the full text without special tokens, followed by ``end_id``.
        """
        for batch, word_tokens, word_indices, offsets in self._by_word(batches):
            token_ids, word_offsets = arrays.flatten_lists(
                word_tokens.take(word_indices)
            )
            text_offsets = word_offsets[offsets]
            yield batch, np.insert(
                token_ids, text_offsets[1:], self.end_id
            ), text_offsets + np.arange(len(offsets))
            del token_ids, word_offsets, word_tokens, word_indices

    def count(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each batch slice with the number of tokens that ``encode`` produces for each text."""
        for batch, word_tokens, word_indices, offsets in self._by_word(batches):
            lengths = (
                pc.list_value_length(word_tokens)
                .to_numpy()
                .take(word_indices.to_numpy())
            )
            yield batch, np.diff(arrays.lengths_to_offsets(lengths)[offsets]) + 1

    def _by_word(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array, np.ndarray]]:
        """Yield (batch slice, token ids per distinct word, dictionary index per word, word offset per text)."""
        _release_freed_memory()
        tokenizer, (cached_words, cached_ids, index) = None, _create_word_cache()
        for batch in arrays.slice_batches(
            batches, size=SLICE_BYTES if self.is_word_wise else _UNCACHED_BATCH_BYTES
        ):
            tokenizer = tokenizer or Tokenizer.from_str(self.definition)
            if cached_words.nbytes + cached_ids.nbytes + index.nbytes > MAX_CACHE_BYTES:
                cached_words, cached_ids, index = _create_word_cache()
            data, offsets = arrays.flatten_bytes(batch["text"])
            boundaries = (
                _find_word_boundaries(data, offsets)
                if self.is_word_wise
                else np.unique(offsets)
            )

            dict_encoded = arrays.to_binary_array(data, boundaries).dictionary_encode()
            cache_positions, new_words, index = _index_words(
                cached_words, index, dict_encoded.dictionary
            )
            chunks = arrays.slice_batches(
                [pa.record_batch({"text": new_words})], size=_UNCACHED_BATCH_BYTES
            )
            cached_words = _append_to_cache(cached_words, [new_words])
            cached_ids = _append_to_cache(
                cached_ids,
                (self._encode_words(tokenizer, chunk["text"]) for chunk in chunks),
            )

            yield batch, cached_ids.take(
                cache_positions
            ), dict_encoded.indices, np.searchsorted(boundaries, offsets)
            del dict_encoded, boundaries
        del tokenizer, cached_words, cached_ids, index
        _release_freed_memory()

    def _encode_words(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode words, passing plain ones directly to the model, which is several times faster than the pipeline."""
        words = words.cast(pa.string())
        is_plain = (
            np.zeros(len(words), bool)
            if self.divider_id is None
            else _plain_word_mask(tokenizer, words)
        )
        fallback_words = words.filter(~is_plain).to_pylist()
        fallback_ids = pa.array(
            [
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in fallback_words
            ],
            _TOKEN_IDS_TYPE,
        )
        if not is_plain.any():
            return fallback_ids
        plain_ids = _encode_plain_words(
            Tokenizer(tokenizer.model), words.filter(is_plain), self.divider_id
        )
        positions = (
            np.where(
                is_plain,
                len(fallback_words) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return pa.concat_arrays([fallback_ids, plain_ids]).take(positions)


def _plain_word_mask(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Return a mask of words that match ``_PLAIN_WORD_PATTERN`` and contain no added token's first character."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    for first_char in {
        token.content[:1] for token in tokenizer.get_added_tokens_decoder().values()
    }:
        is_plain = pc.and_not(is_plain, pc.match_substring(words, first_char))
    return is_plain.to_numpy(False)


def _encode_plain_words(
    model: Tokenizer, words: pa.Array, separator_id: int
) -> pa.Array:
    """Return the token ids of each plain word, batching many separator-terminated pieces into each model call."""
    data, offsets = arrays.flatten_bytes(words)
    is_boundary = np.append(arrays.run_start_mask(_BYTE_CLASSES.take(data)), True)
    is_boundary[1:] &= data != 0x20
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    byte_level_text = (
        _BYTE_TO_UNICODE.take(np.insert(data, boundaries[1:], _SEPARATOR_BYTE))
        .tobytes()
        .decode("utf-16-le")
    )
    chunk_starts = (boundaries + np.arange(len(boundaries)))[
        :-1:_PIECES_PER_CALL
    ].tolist()
    id_buffer = array("I")
    for start, end in pairwise([*chunk_starts, len(byte_level_text)]):
        # A single-item batch skips computing token offsets and runs on the task's own thread.
        id_buffer.fromlist(
            model.encode_batch_fast(
                [byte_level_text[start:end]], add_special_tokens=False
            )[0].ids
        )

    token_ids = np.asarray(id_buffer, np.uint32)
    separator_positions = np.flatnonzero(token_ids == separator_id)
    piece_offsets = np.append(
        0, separator_positions - np.arange(len(separator_positions))
    )
    return arrays.to_list_array(
        np.delete(token_ids, separator_positions),
        piece_offsets[np.searchsorted(boundaries, offsets)],
    )


def _create_word_cache() -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Create a (words, token ids, hash index) cache, seeded with the empty word so every lookup has a candidate."""
    return (
        pa.array([b""], pa.binary()),
        pa.array([[]], _TOKEN_IDS_TYPE),
        np.zeros(1, np.uint64),
    )


def _index_words(
    cached_words: pa.Array, index: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Look up distinct words in the cache and return their positions, the cache misses, and the updated index.

    The positions assume that the misses are appended to ``cached_words``. The index is sorted, and each entry packs
    32 bits of a word's hash above its position. Candidates are compared with the actual word, so a hash collision only
    causes a word to be re-encoded.
    """
    data, offsets = arrays.flatten_bytes(words)
    keys = span_hashes(data, offsets[:-1], np.diff(offsets)) << 32
    order = np.argsort(keys)
    positions = np.empty(len(words), np.uint32)
    positions[order] = (
        index.take(np.searchsorted(index, keys[order]), mode="clip") & 0xFFFFFFFF
    )
    misses = np.flatnonzero(
        pc.not_equal(cached_words.take(positions), words).to_numpy(False)
    )
    positions[misses] = len(cached_words) + np.arange(len(misses))
    new_entries = np.sort(keys[misses] | positions[misses])
    return (
        positions,
        words.take(misses),
        np.insert(index, np.searchsorted(index, new_entries), new_entries),
    )


def _append_to_cache(cache: pa.Array, new_arrays: Iterable[pa.Array]) -> pa.Array:
    """Append using the system allocator, which, unlike Arrow's default pool, releases the memory of each old copy."""
    return pa.concat_arrays([cache, *new_arrays], pa.system_memory_pool())


def _release_freed_memory() -> None:
    """Release unused memory. Arrow and NumPy use separate allocators that cannot reuse each other's freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _supports_word_splitting(settings: dict) -> bool:
    """Return whether text is split only by the standard byte-level regex, so no token crosses our word boundaries."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        settings.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or settings["model"].get("dropout")
    )
    crosses_boundaries = any(
        token.get("lstrip")
        or token.get("rstrip")
        or set(token["content"].encode()) & set(b" " + _WORD_ENDINGS)
        for token in settings.get("added_tokens", ())
    )
    return is_byte_level and not alters_text and not crosses_boundaries


def _get_separator_id(settings: dict) -> int | None:
    """Return the token id of ``_SEPARATOR_BYTE``, or None unless the model encodes separated pieces independently."""
    model = settings["model"]
    boundary_sensitive_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
        "byte_fallback",
    )
    if (
        not _supports_word_splitting(settings)
        or model.get("type") != "BPE"
        or any(map(model.get, boundary_sensitive_options))
    ):
        return None
    separator = chr(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])
    return (
        model["vocab"][separator]
        if [token for token in model["vocab"] if separator in token] == [separator]
        else None
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where the byte-level regex is guaranteed to start a new match.

    These are a space after a visible character, one of ``_WORD_ENDINGS`` after an ASCII letter, and an ASCII letter
    after a single line feed. Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary[1:-1] |= is_letter[:-1] & np.any(
        [data[1:] == ending for ending in _WORD_ENDINGS], axis=0
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & is_letter[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
