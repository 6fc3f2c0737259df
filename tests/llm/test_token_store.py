"""Tests for per-word encoding (against the reference tokenizer) and token store round trips."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import perfect_hash, queries, tokenizing
from meterlake.llm.token_store import TokenStore, write_store
from meterlake.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import make_df

WHITESPACE_CHARS = (
    "\n\n   \t\r\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
)
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZé,.'1×日",
    "'s",
    "'ll",
    " the",
    "\N{GRINNING FACE}",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 50_000)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(8000)
    ]
    batches = [pa.record_batch({"text": texts}), pa.record_batch({"text": [""]})]
    encoded = Vocabulary.load(path).encode(batches)
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in encoded
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    reference_encodings = Tokenizer.from_file(path).encode_batch(
        [*texts, ""], add_special_tokens=False
    )
    assert actual == [[*encoding.ids, 2] for encoding in reference_encodings]


@pytest.mark.parametrize("count", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(count):
    hashes, fingerprints = np.random.default_rng(count).integers(
        0, 2**64, (2, count), np.uint64
    )
    pilots = perfect_hash.find_pilots(hashes, fingerprints)[
        perfect_hash.compute_buckets(hashes, count)
    ]
    assert sorted(perfect_hash.compute_slots(fingerprints, pilots, count)) == list(
        range(count)
    )


def test_round_trip_with_edge_case_rows(spark, tmp_path, vocabulary, encode):
    rows = [
        *((n * 7 % 300, random_text(n, n % 20)) for n in range(300)),
        *edge_case_rows(),
    ]
    store_dir = str(tmp_path / "a store")
    write_store(documents(spark, rows), store_dir, vocabulary, keys_per_index=60)
    store = TokenStore.open(store_dir)

    fetched = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]
    assert to_multiset(zip((row.doc_id for row in fetched), token_ids)) == to_multiset(
        (row[0], encode(row[1])) for row in rows
    )
    assert [row.doc_id for row in fetched] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [*(row.start for row in fetched), store.tokens] == [
        0,
        *accumulate(map(len, token_ids)),
    ]
    stored_tokens = np.concatenate(
        [
            np.fromfile(path, "<u2")
            for path in sorted(Path(store_dir).glob("shard-*.ids"))
        ]
    )
    assert stored_tokens.tolist() == [
        token for doc_tokens in token_ids for token in doc_tokens
    ]

    assert store.get(7).tolist() == encode(random_text(1, 1))
    assert store.get(9003, 1) is not None and store.get(None, 1) is not None
    assert store.get(9003, 2) is None and all(
        store.get(missing_id) is None for missing_id in range(300, 500)
    )
    lookup_keys_df = make_df(
        spark,
        [(7, 0), (7, 0), (7, 1), (301, 0), (7, None)],
        doc_id="bigint",
        copy="bigint",
    )
    assert [row.doc_id for row in store.fetch(lookup_keys_df).collect()] == [7, 7]


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    store = write_store(
        documents(spark, [(1, "")]),
        str(tmp_path / "store"),
        Vocabulary.load(end_id=70_000),
    )
    assert store.get(1).tolist() == [70_000]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, vocabulary
):
    store = write_store(documents(spark, []), str(tmp_path / "store"), vocabulary)
    assert store.fetch(store.keys(spark)).collect() == [] and store.get(1) is None
    with pytest.raises(FileExistsError):
        write_store(documents(spark, []), str(tmp_path / "store"), vocabulary)


def test_token_store_round_trip_query_on_sample_data(spark, medium_extract, encode):
    start, expected = 0, []
    for doc_id, text, *_ in sorted(read_sample_rows(medium_extract)):
        token_ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_multiset(
        queries.token_store_round_trip(spark, medium_extract)
    ) == to_multiset(expected)
