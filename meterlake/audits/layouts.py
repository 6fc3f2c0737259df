"""Schema drift detection for source files. Ingestion tolerates drift silently; this audit reports its impact."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from meterlake.functions.columns import explode_rows
from meterlake.operators.combine import union_all
from meterlake.operators.conform import (
    get_fields_by_canonical_name,
    is_uncastable,
    retyped_columns,
)
from meterlake.schemas import FILE_MONTH, PUBLISHED_NAMES, TRIP_COLUMNS

REPORT_COLUMNS = {
    "file_month": "string",
    "column_name": "string",
    "change": "string",
    "found_as": "string",
    "row_count": "bigint",
    "filled_values": "bigint",
    "unfit_values": "bigint",
}


def detect_schema_drift(spark: SparkSession, raw_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return one row per file and column that is ``missing``, ``extra``, ``retyped`` or only ``respelled``.

    Each DataFrame in ``raw_dfs`` holds the raw files that share a schema, plus their file month. ``filled_values``
    counts the column's non-null values, which ingestion drops if the column is extra. ``unfit_values`` counts
    uncastable values, any of which causes ingestion to reject the file. Only drifted columns are read.
    """
    reports = [
        spark.range(0).select(
            *(
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in REPORT_COLUMNS.items()
            )
        )
    ]
    for raw_df in raw_dfs:
        if changes := list(_iter_column_changes(raw_df)):
            reports.append(
                raw_df.groupBy(F.col(FILE_MONTH).alias("file_month")).agg(
                    explode_rows(*changes)
                )
            )
    return union_all(reports)


def _iter_column_changes(raw_df: DataFrame) -> Iterator[dict[str, Column]]:
    source_fields = get_fields_by_canonical_name(raw_df.drop(FILE_MONTH))
    retyped = retyped_columns(raw_df)
    for name in TRIP_COLUMNS:
        if name not in source_fields:
            yield _described(name, "missing")
    for name, field in source_fields.items():
        if name not in TRIP_COLUMNS:
            yield _described(name, "extra", field)
        elif name in retyped:
            yield _described(name, "retyped", field) | {
                "unfit_values": F.count_if(is_uncastable(field))
            }
        elif field.name != PUBLISHED_NAMES.get(name, name):
            yield _described(name, "respelled", field)


def _described(
    name: str, change_type: str, field: StructField | None = None
) -> dict[str, Column]:
    return {
        "column_name": F.lit(name),
        "change": F.lit(change_type),
        "found_as": F.lit(
            f"{field.name} {field.dataType.simpleString()}" if field else None
        ),
        "row_count": F.count("*"),
        "filled_values": F.count(f"`{field.name}`") if field else F.lit(0),
        "unfit_values": F.lit(0),
    }
