"""Tests for language identification against reference naive Bayes and on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterlake import DataError
from meterlake.llm import language, queries
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "ru": "абвгде"}
TRAINING_ROWS = [
    (n, random_text(n, 20, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 5 + ["bb"])
]


def cells(text):
    return language.NgramFeatureConfig().cells(pa.array([text]), np.zeros(1, int))


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        documents(spark, [*TRAINING_ROWS, (50, "abc", None), (51, None, "aa")])
    )


def test_features_are_character_ngrams_within_document_boundaries():
    ngram_counts = Counter(
        " ab ab é "[start : start + size]
        for size in (1, 2, 3)
        for start in range(10 - size)
    )
    assert sorted(Counter(cells("Ab, 12 ab É").tolist()).values()) == sorted(
        ngram_counts.values()
    )
    batch_features = language.NgramFeatureConfig().cells(
        pa.array(["ab", "", "cd"]), np.zeros(3, int)
    )
    assert sorted(batch_features) == sorted(
        np.concatenate([cells("ab"), cells(""), cells("cd")])
    )


def test_scores_match_dense_naive_bayes_posteriors(spark, model):
    counts = {lang: np.full(2**16, 0.1) for lang in ALPHABETS}
    for _, text, lang in [*TRAINING_ROWS, (51, "", "aa")]:
        counts[lang] += np.bincount(cells(text), minlength=2**16)
    texts = ["def", "e", "fed de", "abc", "где", "zz"]
    for row in language.predict(documents(spark, enumerate(texts)), model).collect():
        joint = np.array(
            [
                np.prod(lang_counts[cells(texts[row.doc_id])] / lang_counts.sum())
                for lang_counts in counts.values()
            ]
        ) * [6, 6, 5]
        assert row.lang_pred == [*ALPHABETS][joint.argmax()]
        assert row.score == pytest.approx(joint.max() / joint.sum(), abs=1e-4)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*edge_case_rows(), (1, "123 ... \N{GRINNING FACE}")]
    predictions = language.predict(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {1, 9000, 9001, 9002, None}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    assert to_multiset(
        language.predict(docs_df, language.train(docs_df))
    ) == to_multiset([(1, "x", 0.5), (2, "x", 0.5)])


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_df = documents(spark, [])
    assert language.predict(empty_df, model).collect() == []
    assert to_multiset(
        language.predict(documents(spark, [(1, "abc")]), language.train(empty_df))
    ) == to_multiset([(1, "und", 0.0)])


def test_train_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(DataError):
        language.train(
            documents(spark, TRAINING_ROWS), language.NgramFeatureConfig(bits=23)
        )


def test_held_out_accuracy_on_sample_data(spark, medium_extract):
    labels = {row[0]: row[2] for row in read_sample_rows(medium_extract)}
    predictions = queries.language_id(spark, medium_extract).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels) and 0.15 < len(is_correct) / len(labels) < 0.35
    )
    assert np.mean(is_correct) > 0.95
