"""Five-stage pipeline that turns raw documents into packed training sequences. Part of ``meterlake.llm``.

Each stage reads the previous stage's output back from Parquet, and all but the last preserve the input schema.
Handling of nulls, duplicate rows and other edge cases is documented on each stage's operator. Empty input produces
empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontamination, jaccard_join, line_dedup, packing, quality
from meterlake.llm.queries import read_table
from meterlake.llm.tokenizing import Vocabulary
from meterlake.sources.scratch import drop_materialized, materialize_step


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines and drop texts that are null, short, repetitive or mostly boilerplate."""
    return quality.filter_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents left empty. Null texts are kept."""
    return line_dedup.remove_repeated_runs(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the lowest-id document in each near-duplicate cluster. Texts with no words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text counts as a single end-of-text token."""
    return packing.pack_documents(
        packing.compute_token_lengths(docs, Vocabulary.load())
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each in the shared checkpoint directory.

    Once a stage's output is materialized, its intermediate tables and the previous stage's output are dropped, so the
    directory never holds more than two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
