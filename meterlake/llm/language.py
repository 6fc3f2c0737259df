"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram in the labelled texts, pre-aggregating within each task. The model is a matrix whose
size is bounded and independent of the corpus size. It is broadcast, so prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DataError
from meterlake.llm.arrays import flatten_bytes, run_start_mask, slice_batches
from meterlake.llm.documents import doc_id, map_text_batches, sanitize_text

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_CELLS = 2**24
_SPACE_CODE = 0x20
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class NgramFeatureConfig:
    """Feature hashing settings: character n-grams of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 3
    bits: int = 16

    def cells(self, texts: pa.Array, row_indices: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram in a flattened matrix with one column per feature.

        ``row_indices`` gives the matrix row of each text. Texts are lowercased, and each run of non-letter ASCII
        characters is collapsed to a single space.
        """
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
        chars = np.frombuffer(
            flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), pc.utf8_length(padded).to_numpy()
        )
        is_letter = (chars >= ord("a")) & ((chars <= ord("z")) | (chars > 127))
        keep_mask = is_letter | run_start_mask(is_letter) | run_start_mask(text_ids)
        chars = np.where(is_letter, chars, np.uint32(_SPACE_CODE))[keep_mask]
        text_ids = text_ids[keep_mask]

        index_dtype = np.min_scalar_type(int(row_indices.max()) + 1 << self.bits)
        row_offsets = (row_indices.astype(index_dtype) << self.bits).take(text_ids)
        cell_indices = []
        hashes = np.zeros(len(chars), np.uint32)
        for offset in range(min(self.longest, len(chars))):
            count = len(chars) - offset
            hashes = (
                (hashes[:count] ^ (hashes[:count] >> 15)) + chars[offset:]
            ) * np.uint32(_HASH_MULTIPLIER)
            cell_indices.append(
                (row_offsets[:count] | (hashes >> (32 - self.bits)))[
                    text_ids[:count] == text_ids[offset:]
                ]
            )
        return np.concatenate(cell_indices)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted language labels, their log priors, and a language-by-feature log probability matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    features: NgramFeatureConfig


def train(
    labelled_df: DataFrame,
    features: NgramFeatureConfig = NgramFeatureConfig(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, without sampling.

    Rows with a null language are skipped, null and empty texts contribute only to the priors, and duplicate rows are
    each counted. If no row is labelled, the model has no languages. Raises ``DataError`` if the number of languages
    would make the model exceed ``MAX_MODEL_CELLS``.
    """
    examples = labelled_df.select(
        sanitize_text(), F.col("lang").cast("string").alias("lang")
    ).filter("lang IS NOT NULL")
    max_languages = MAX_MODEL_CELLS >> features.bits
    language_counts = (
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise DataError(
            f"more than {max_languages} languages; hash the features to fewer bits"
        )
    languages = [language for language, _ in language_counts]
    cell_count = len(languages) << features.bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cell_count, np.int64)
        for batch in slice_batches(batches):
            language_indices = pc.index_in(
                batch["lang"], pa.array(languages)
            ).to_numpy()
            np.add.at(counts, features.cells(batch["text"], language_indices), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    partial_counts = map_text_batches(examples, count_features, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.full((len(languages), 1 << features.bits), smoothing)
    matrix.reshape(-1)[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    priors = np.array([count for _, count in language_counts], float)
    log_probabilities = np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_probabilities, features
    )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each row, using only its full text.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties resolve to the first language in the model. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    if not model.languages:
        return docs.select(
            doc_id(),
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    labels = [*model.languages, UNDETERMINED_LANGUAGE]
    log_priors = model.log_priors
    features = model.features

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            log_joint = log_priors[:, None] + _compute_log_likelihoods(
                batch["text"], broadcast_matrix.value, features
            )
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = pa.array(labels).take(
                np.where(has_letter, log_joint.argmax(axis=0), len(labels) - 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": posterior * has_letter,
                }
            )

    texts = docs.select(doc_id(), sanitize_text()).withColumn(
        "has_letter", F.col("text").rlike(r"\p{L}")
    )
    return map_text_batches(
        texts, classify, "doc_id long, lang_pred string, score double"
    )


def _compute_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray, features: NgramFeatureConfig
) -> np.ndarray:
    """Multiply the model matrix by the sparse feature counts, returning a language-by-text matrix."""
    cells = np.sort(features.cells(texts, np.arange(len(texts))))
    run_starts = np.flatnonzero(run_start_mask(cells))
    counts = np.diff(run_starts, append=len(cells)).astype(float)
    cells = cells[run_starts].astype(np.int64)
    feature_ids = cells & ((1 << features.bits) - 1)
    text_starts = np.flatnonzero(run_start_mask(cells >> features.bits))
    return np.array(
        [
            np.add.reduceat(weights.take(feature_ids) * counts, text_starts)
            for weights in log_probabilities
        ]
    )
