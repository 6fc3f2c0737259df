"""Queries that run each operator with its production settings on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    decontamination,
    jaccard_join,
    language,
    line_dedup,
    packing,
    quality,
    substring_dedup,
    token_store,
    warc,
)
from meterlake.llm.documents import DOC_KEY
from meterlake.llm.tokenizing import Vocabulary
from meterlake.sources.scratch import new_scratch_path

FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's payload size, digest and revisit target."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    records = warc.resolve_revisits(warc.read_archives(spark, archive_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and maximum score and overlaps."""
    items = decontamination.split_items(read_table(spark, folder, "benchmark"))
    metric_names = ("score", "question_overlap", "answer_overlap")
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), items
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            F.zeroifnull(F.array_max(f"leaks.{name}")).alias(name)
            for name in metric_names
        ),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning per-document counts and a digest of the remaining content."""
    return substring_dedup.remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store each document's token ids and fetch them via the index, returning their start offset, count and checksum."""
    docs = read_table(spark, folder, "documents")
    written_store = token_store.write_store(
        docs, new_scratch_path(spark, "tokens"), Vocabulary.load()
    )
    store = token_store.TokenStore.open(written_store.folder)
    fetched = store.fetch(store.keys(spark))
    return fetched.select(
        "doc_id",
        "start",
        F.col("n_tokens").cast("long"),
        F.crc32("ids").alias("ids_crc32"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% of documents marked ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = language.predict(docs, language.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def winnowed_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, returning each document's remaining text and the number of characters removed."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.length("text").alias("chars_before")
    )
    chars_removed = F.coalesce(F.col("chars_before") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    return line_dedup.remove_repeated_runs(docs, keep_emptied=True).select(
        "doc_id", "text", chars_removed.alias("n_removed")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, boilerplate lines and ``kept`` flag."""
    return quality.assess(read_table(spark, folder, "documents")).drop(DOC_KEY)


def chosen_path_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles and a 0.8 Jaccard threshold."""
    classes = jaccard_join.find_near_duplicate_classes(
        read_table(spark, folder, "documents")
    )
    return classes.select("doc_id", "class_id", "n_links")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in 2,048-token sequences, with near duplicates packed separately."""
    return packing.pack_documents(
        packing.compute_clustered_token_lengths(
            read_table(spark, folder, "documents"), Vocabulary.load()
        )
    )
