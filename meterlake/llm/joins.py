"""Helpers for joining narrow operator results to a much wider table, such as the document texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from meterlake.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_WORD_BYTES = 8


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join, estimating its size in the same pass, and add a join strategy hint.

    Up to ``MAX_BROADCAST_BYTES``, it is broadcast to avoid shuffling the wide side. Above that, a shuffle hash join
    avoids sorting the wide side, and adaptive query execution splits skewed partitions. Both give the same result.
    """
    row_bytes = sum(
        (_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(_WORD_BYTES),
    )
    materialized, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return materialized.hint(
        "broadcast" if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return 4 * _WORD_BYTES + F.coalesce(F.array_size(column), F.lit(0)).cast(
            "long"
        ) * (_get_fixed_width(data_type.elementType) + 1)
    if isinstance(data_type, StringType | BinaryType):
        return 2 * _WORD_BYTES + F.coalesce(F.octet_length(column), F.lit(0)).cast(
            "long"
        )
    return F.lit(_get_fixed_width(data_type))


def _get_fixed_width(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 2 * _WORD_BYTES + sum(
            _get_fixed_width(field.dataType) for field in data_type
        )
    if isinstance(data_type, NumericType | BooleanType):
        return _WORD_BYTES
    raise TypeError(f"a nested {data_type.simpleString()} has no fixed width")
