"""Validate NOT NULL and primary key constraints before writing, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.errors import ConstraintError
from meterlake.functions.columns import any_null, sum_or_zero
from meterlake.schemas import TableSpec


def evaluate_constraints(
    df: DataFrame, spec: TableSpec, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Validate each batch of ``df``, grouped by ``by``, against a table's constraints in a single pass.

    Returns ``offered_rows``, the input row count; ``null_rows``, the rows with a null in a required column;
    ``repeated_keys``, the number of duplicated non-null keys; and ``accepted``, true when neither constraint is
    violated. Each entry in ``conditions`` adds a column of that name counting the matching rows.
    """
    key_counts = df.groupBy(*by, *spec.key).agg(
        F.count("*").alias("offered_rows"),
        F.count_if(any_null(spec.required)).alias("null_rows"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    if spec.key:
        batch_counts = key_counts.groupBy(*by).agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("offered_rows", "null_rows", *conditions)
            ),
            F.count_if((F.col("offered_rows") > 1) & ~any_null(spec.key)).alias(
                "repeated_keys"
            ),
        )
    else:
        batch_counts = key_counts.withColumn("repeated_keys", F.lit(0).cast("bigint"))
    return batch_counts.withColumn(
        "accepted", F.expr("null_rows = 0 AND repeated_keys = 0")
    )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` if writing ``df`` would violate the table's constraints.

    This is nearly free for the trip tables, which have no primary key: non-nullable columns are skipped, and
    the null check on the month is resolved by partition pruning.
    """
    nullable_columns = [name for name in spec.required if df.schema[name].nullable]
    if not spec.key and (
        not nullable_columns or df.filter(any_null(nullable_columns)).isEmpty()
    ):
        return
    result = evaluate_constraints(df, spec).first()
    if not result.accepted:
        raise ConstraintError(
            f"write to {spec.qualified_name} rejected: {result.null_rows} rows lack a required value, "
            f"{result.repeated_keys} keys are repeated"
        )
