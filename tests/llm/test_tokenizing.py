"""Tests that batched word encoding matches the reference tokenizer without per-word Python calls."""

import cProfile
import json
import multiprocessing
import pstats
import random
from concurrent.futures import ProcessPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import tokenizing
from meterlake.llm.tokenizing import Vocabulary

TEXT_FRAGMENTS = [
    *map(chr, range(256)),
    *" " * 40,
    *"\n" * 20,
    *"the" * 20,
    "'s",
    "'re",
    "日",
    "<|endoftext|>",
]


def random_texts():
    # Synthetic texts that mix all character classes in random order.
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20))) for _ in range(6000)
    ]


def assert_matches_reference_tokenizer(vocabulary, texts):
    batches = [
        *pa.table({"text": texts}).to_batches(500),
        pa.record_batch({"text": [""]}),
    ]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in [*texts, ""]
    ]
    encoded = vocabulary.encode(batches)
    assert [
        doc_tokens.tolist()
        for _, ids, offsets in encoded
        for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected
    assert [n for _, lengths in vocabulary.count(batches) for n in lengths] == list(
        map(len, expected)
    )


def calls_to_encode(text):
    encoded = Vocabulary.load().encode([pa.record_batch({"text": [text]})])
    profile = cProfile.Profile()
    profile.runcall(list, encoded)
    return pstats.Stats(profile).total_calls


def test_encoding_uncached_words_avoids_per_word_calls():
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghé", k=8)) + rng.choice(["", "!!", "7", ".\n"])
        for _ in range(20_000)
    ]
    # Use a separate process: the profiler counts calls on all threads, including the one freeing earlier tests' Java objects.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        call_count = executor.submit(
            calls_to_encode, " ".join(words).replace("\n ", "\n")
        ).result()
    assert call_count < len(words) / 4


def test_token_ids_and_counts_match_reference_tokenizer():
    assert_matches_reference_tokenizer(Vocabulary.load(), random_texts())


def test_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokenizing,
        "span_hashes",
        lambda data, starts, lengths: (lengths % 2).astype(np.uint64),
    )
    assert_matches_reference_tokenizer(Vocabulary.load(), random_texts())


@pytest.mark.parametrize(
    "token, merges, ignore_merges", [("eÿ", [["e", "ÿ"]], False), ("Ġhht", [], True)]
)
def test_separator_sensitive_models_match_reference_tokenizer(
    tmp_path, token, merges, ignore_merges
):
    tokenizer_config = json.loads(Vocabulary.load().definition) | {"added_tokens": []}
    model = tokenizer_config["model"]
    model["vocab"][token] = len(model["vocab"])
    model |= {"merges": merges + model["merges"], "ignore_merges": ignore_merges}
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    assert_matches_reference_tokenizer(
        Vocabulary.load(str(tmp_path / "changed.json")), ["the hht, one more hht"]
    )
