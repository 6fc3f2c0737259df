"""Joins, unions and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import sum_or_zero
from meterlake.functions.hashing import fingerprint, bloom_filter_position
from meterlake.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum 64-bit words in the ``possible_matches`` Bloom filter. The words and their indexes fit in a broadcast.
FILTER_WORDS = 1 << 21
_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}
_BYTES_PER_FIELD = 8


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint only if ``rows`` is guaranteed to fit within ``MAX_BROADCAST_BYTES``.

    The size is the row count times the row width. The count is probed here unless the caller passes ``row_count``.
    DataFrames with variable-width columns, such as strings or arrays, never get the hint. Without it the join
    shuffles, and AQE handles skewed keys.
    """
    if any(dtype not in _FIXED_WIDTH_TYPES for _, dtype in rows.dtypes):
        return rows
    max_rows = MAX_BROADCAST_BYTES // (_BYTES_PER_FIELD * (len(rows.columns) + 1))
    is_small = (
        rows.offset(max_rows).isEmpty() if row_count is None else row_count <= max_rows
    )
    return F.broadcast(rows) if is_small else rows


def possible_matches(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys, including nulls, may occur in ``wanted``. Use it to pre-filter before a shuffle.

    Uses a Bloom filter of key fingerprints, whose size is bounded regardless of the number of keys. There are no
    false negatives, and false positives are rare until ``wanted`` has tens of millions of keys.
    """
    key_hash = fingerprint(keys).alias("_mark")
    word_index, bit_mask = bloom_filter_position("_mark", FILTER_WORDS)
    bloom_filter = (
        wanted.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    bloom_filter, metrics = materialize_with_metrics(bloom_filter, rows=F.count("*"))
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(bit_mask) == 0
    )
    return (
        rows.select("*", key_hash)
        .join(
            broadcast_if_small(bloom_filter, metrics["rows"]),
            might_contain,
            "left_semi",
        )
        .drop("_mark")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest version for each key, including null keys, and drop ``version_column``."""
    value_columns = [
        name for name in rows.columns if name not in (*keys, version_column)
    ]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), version_column).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with new keys inserted and existing keys updated. ``updates`` must have one row per key."""
    versions = union_all(
        [
            updates.withColumn("_version", F.lit(1)),
            target.withColumn("_version", F.lit(0)),
        ]
    )
    return get_latest_per_key(versions, keys, "_version")


def with_total_row(counts: DataFrame, label_column: str) -> DataFrame:
    """Add a grand total row labeled ``all`` and sort by ``label_column``. The totals are zero for empty input."""
    exploded = counts.withColumn(
        label_column, F.explode(F.array(label_column, F.lit("all")))
    )
    empty_total = counts.sparkSession.sql(f"SELECT 'all' AS {label_column}")
    sums = (
        sum_or_zero(name).alias(name) for name in counts.columns if name != label_column
    )
    return (
        union_all([exploded, empty_total])
        .groupBy(label_column)
        .agg(*sums)
        .orderBy(label_column)
    )
