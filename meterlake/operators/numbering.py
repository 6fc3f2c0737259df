"""Deterministic, skew-tolerant row numbering for data with any number of duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import sum_or_zero
from meterlake.functions.hashing import fingerprint, bloom_filter_position
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.ordering import histogram, with_running_totals, bucket_by_range
from meterlake.session import get_shuffle_partitions
from meterlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Groups of about this size or larger are treated as skewed and numbered across multiple tasks.
LARGE_GROUP_ROWS = 5_000
SAMPLED_ROWS_PER_LARGE_GROUP = 10
# Minimum number of copies of a row worth sending to another task.
MIN_RUN_LENGTH = 1_000
# Below this row count, shuffling all rows is faster than finding the duplicate keys first.
SIFTED_FROM_ROWS = 1_000_000
# Maximum 64-bit words in the Bloom filter, and the duplicate rows per word above which it is too saturated to help.
SIEVE_WORDS = 1 << 20
ROWS_PER_SIEVE_WORD = 32


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    clustered: bool = False,
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``. Null keys compare equal and no rows are dropped.

    Rows are sorted by ``order`` and then by the remaining columns, nulls last, so the result is independent of input
    order and partitioning. Regular groups need one shuffle. Skewed groups, detected by sampling, are numbered without
    moving them to a single partition. Both paths give the same numbers, so the sample only affects performance.

    With ``clustered``, the shuffle uses range partitioning and leaves the rows sorted by the first key column.
    """
    if "copies" in (*rows.columns, name):
        # Skewed groups use "copies" as their count column, so temporarily rename the caller's column.
        def rename_reserved(columns: Sequence[str]) -> list[str]:
            return [
                "_own_copies" if column == "copies" else column for column in columns
            ]

        renamed = rows.toDF(*rename_reserved(rows.columns))
        numbered = with_row_number(
            renamed,
            rename_reserved(keys),
            rename_reserved(order),
            *rename_reserved([name]),
            clustered,
        )
        return numbered.withColumnRenamed("_own_copies", "copies")

    tiebreakers = [column for column in rows.columns if column not in (*keys, *order)]
    ordering = [F.asc_nulls_last(column) for column in (*order, *tiebreakers) or keys]

    skewed_groups = _find_skewed_groups(rows, keys)
    if skewed_groups is None:
        return _number_by_window(rows, keys, ordering, name, clustered)
    is_skewed = fingerprint(keys) == skewed_groups["_large"]
    non_skewed = _number_by_window(
        rows.join(skewed_groups, is_skewed, "left_anti"),
        keys,
        ordering,
        name,
        clustered,
    )
    return non_skewed.unionByName(
        _number_by_counting(
            rows.join(skewed_groups, is_skewed, "left_semi"), keys, ordering, name
        )
    )


def with_row_number_mostly_distinct(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    clustered: bool = False,
) -> DataFrame:
    """Add the same row numbers as ``with_row_number``, but avoid shuffling rows whose key is unique."""
    return number_duplicates(
        rows, keys, name, lambda df: with_row_number(df, keys, order, name, clustered)
    )


def number_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    number: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add column ``name``, set to 1 for rows with a unique key and computed by the ``number`` callback for the rest.

    Only fingerprints are shuffled to find the duplicate keys, each of which sets four bits in a Bloom filter of
    bounded size. A row that does not match the filter is unique and gets 1 without a shuffle. The rest, including a
    few false positives, are passed to ``number``. If the input is small or has too many duplicates, all rows are
    passed to ``number``.
    """
    if (row_count := rows.count()) < SIFTED_FROM_ROWS:
        return number(rows)

    hashed = rows.withColumn("_mark", fingerprint(keys))
    word_index, bit_mask = bloom_filter_position("_mark", SIEVE_WORDS)
    duplicate_hashes = histogram(hashed, ["_mark"]).filter("copies > 1")
    words = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits"), F.sum("copies").alias("copies")
    )
    words, metrics = materialize_with_metrics(
        words, words=F.count("*"), rows=sum_or_zero("copies")
    )
    if metrics["rows"] > min(row_count / 2, SIEVE_WORDS * ROWS_PER_SIEVE_WORD):
        drop_materialized(words)
        return number(rows)

    bloom_filter = broadcast_if_small(words.drop("copies"), metrics["words"])
    joined = hashed.join(bloom_filter, word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    unique_rows = (
        joined.filter(~is_candidate)
        .select(*rows.columns)
        .withColumn(name, F.lit(1).cast("bigint"))
    )
    candidates = materialize(joined.filter(is_candidate).select(*rows.columns))
    return unique_rows.unionByName(number(candidates))


def expand_copies(counted: DataFrame, name: str) -> DataFrame:
    """Invert a ``histogram`` by repeating each row ``copies`` times, numbered from 1 in column ``name``.

    Rows with many copies are first split into chunks and repartitioned so that they are exploded in parallel.
    ``counted`` is materialized so that it is computed only once for the skewed and non-skewed branches.
    """
    counted, metrics = materialize_with_metrics(
        counted, large=F.count_if(F.col("copies") > LARGE_GROUP_ROWS)
    )
    copies = F.col("copies")
    chunk_start = F.col("_first")
    chunk_size = F.col("_length")
    one = F.lit(1).cast("bigint")
    non_skewed = counted.filter(copies <= LARGE_GROUP_ROWS).withColumn(
        name, F.explode(F.sequence(one, copies))
    )
    if not metrics["large"]:
        return non_skewed.drop("copies")
    skewed = (
        counted.filter(copies > LARGE_GROUP_ROWS)
        .withColumn(
            "_length", F.greatest(F.lit(MIN_RUN_LENGTH), F.ceil(F.sqrt(copies)))
        )
        .withColumn("_first", F.explode(F.sequence(one, copies, chunk_size)))
        .repartition(
            get_shuffle_partitions(counted.sparkSession), chunk_start, *counted.columns
        )
        .withColumn(
            name,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, copies))
            ),
        )
        .drop("_length", "_first")
    )
    return non_skewed.unionByName(skewed).drop("copies")


def _find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the fingerprints of groups that look skewed in a sample, or None. Materialized to keep them stable."""
    skewed_groups = (
        rows.select(*keys)
        .sample(min(1.0, SAMPLED_ROWS_PER_LARGE_GROUP / LARGE_GROUP_ROWS), seed=0)
        .groupBy(fingerprint(keys).alias("_large"))
        .count()
        .filter(F.col("count") >= SAMPLED_ROWS_PER_LARGE_GROUP)
        .drop("count")
    )
    if skewed_groups.isEmpty():
        return None
    skewed_groups, metrics = materialize_with_metrics(
        skewed_groups, groups=F.count("*")
    )
    return broadcast_if_small(skewed_groups, metrics["groups"])


def _number_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    ordering: Sequence[Column],
    name: str,
    clustered: bool,
) -> DataFrame:
    # The fingerprint distributes rows that share the first key column and resolves most sort comparisons.
    leading_keys = [keys[0], "_fingerprint"]
    rows = rows.withColumn("_fingerprint", fingerprint(keys))
    if clustered:
        rows = rows.repartitionByRange(*leading_keys)
    row_number = F.row_number().over(
        Window.partitionBy(*leading_keys, *keys[1:]).orderBy(*ordering)
    )
    return rows.withColumn(name, row_number.cast("bigint")).drop("_fingerprint")


def _number_by_counting(
    rows: DataFrame, keys: Sequence[str], ordering: Sequence[Column], name: str
) -> DataFrame:
    """Count each distinct row, then expand it and offset its row numbers by the running total of preceding rows."""
    bucketed_counts = bucket_by_range(histogram(rows, rows.columns), [*keys, *ordering])
    with_offsets = with_running_totals(bucketed_counts, keys, ordering, ["copies"])
    return expand_copies(with_offsets, name).select(
        *rows.columns, (F.col("copies_before") + F.col(name)).alias(name)
    )
