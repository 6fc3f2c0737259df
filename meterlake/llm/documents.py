"""Shared helpers for keying document tables and applying operator results to their rows.

A table must have ``doc_id`` and ``text``. Null text is treated as empty. Ids may be null or duplicated, so documents
are identified by a composite key of the id and a hash of the text. Keys sort by id, with nulls last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.joins import materialize_join_side

DOC_KEY = "doc_key"
DOC_KEY_FIELD = f"{DOC_KEY} struct<id: bigint, variant: bigint>"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 1024 * 1024
_MAX_DOC_ID = 2**63 - 1

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def document_key(*extra_columns: Column) -> Column:
    """Build the composite document key, including any ``extra_columns`` in its hash."""
    variant = F.xxhash64(F.isnull("doc_id"), sanitize_text(), *extra_columns)
    return F.struct(
        F.coalesce(doc_id(), F.lit(_MAX_DOC_ID)).alias("id"), variant.alias("variant")
    ).alias(DOC_KEY)


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only the document key, id and sanitized text."""
    return docs.select(document_key(), doc_id(), sanitize_text())


def map_text_batches(df: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Run ``mapInArrow`` over text rows, setting the session's Arrow batch byte limit if it is unset.

    Several copies of each batch are held off-heap, so Spark's default limit costs hundreds of megabytes per core.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even inside a higher-order array function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def window_starts(values: Column, width: int = 1) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` elements in an array."""
    last_start = F.size(values) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines as structs of their original zero-based line ``number`` and ``text``."""
    numbered_lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("number"), line.alias("text")),
    )
    return F.filter(numbered_lines, lambda line: line["text"].rlike(r"\S"))


def apply_line_edits(docs: DataFrame, edits: DataFrame, join_key: Column) -> DataFrame:
    """Remove lines and documents, preserving the columns of ``docs`` and updating ``n_chars`` if present.

    ``edits`` must have at most one row per key, with a ``kept`` flag and the line numbers in ``removed_lines``. Rows
    with no matching edit are unchanged.
    """
    materialized_edits = materialize_join_side(
        edits.select(DOC_KEY, "kept", "removed_lines")
    )
    joined = (
        docs.select(F.struct("*").alias("row"), join_key)
        .join(materialized_edits, DOC_KEY, "left")
        .filter("kept IS NOT FALSE")
    )

    def rebuild_text(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(window_starts(lines), "removed_lines"),
                lambda i: lines[i],
            ),
            "\n",
        )

    joined = joined.withColumn(
        "edited",
        F.when(
            F.isnotnull("removed_lines"),
            bind_once(F.split("row.text", "\n"), rebuild_text),
        ),
    )
    row = F.col("row").withField("text", F.coalesce("edited", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("edited"), "row.n_chars"))
    return joined.select(row.alias("row")).select("row.*")
