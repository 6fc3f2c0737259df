"""File-level audits. Inputs are bronze records, before the month filter is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import format_month, to_month_ordinal
from meterlake.functions.columns import explode_rows, sum_or_zero
from meterlake.functions.rules import RATE_CODES
from meterlake.operators.checks import find_unaccepted_values
from meterlake.operators.combine import broadcast_if_small, join_null_safe
from meterlake.operators.labels import in_file_month, with_labels, with_payment_flag
from meterlake.operators.ordering import histogram
from meterlake.operators.star import VENDOR_NAMES
from meterlake.schemas import (
    FILE_MONTH,
    TRIP_NATURAL_KEY,
    PICKUP,
    PICKUP_MONTH,
    PUBLISHED_NAMES,
    TRIP_COLUMNS,
)
from meterlake.sources.scratch import materialize, materialize_with_metrics

NUMERIC_COLUMNS = [
    name for name, dtype in TRIP_COLUMNS.items() if dtype in ("int", "bigint", "double")
]

# Allowed values for each coded column, as defined in the publisher's data dictionary.
ALLOWED_VALUES = {
    "vendor_id": VENDOR_NAMES,
    "rate_code_id": RATE_CODES,
    "store_and_fwd_flag": ("Y", "N"),
}

# Order matters: each record's amount is assigned to the first bucket whose condition matches.
REVENUE_BUCKET_CONDITIONS = {
    "out_of_month": "in_month IS NOT TRUE",
    "invalid_trip": "NOT is_valid_trip",
    "unlisted_payment": "is_valid_payment IS NULL",
    "invalid_payment": "NOT is_valid_payment",
    "valid_revenue": "true",
}


def column_profile(records: DataFrame) -> DataFrame:
    """Compute null, zero, negative and distinct counts, plus min and max, per file and numeric column.

    All statistics are derived from per-column value counts built in a single scan.
    """
    # Casting bigint to double can lose precision, so keep the exact value as well for the distinct count.
    unpivot_rows = [
        {
            "position": F.lit(position),
            "value": f"double({name})",
            "exact": name if TRIP_COLUMNS[name] == "bigint" else "0L",
        }
        for position, name in enumerate(NUMERIC_COLUMNS)
    ]
    values = records.select(
        F.col(FILE_MONTH).alias("file_month"), explode_rows(*unpivot_rows)
    )
    published_names = F.lit(
        [PUBLISHED_NAMES.get(name, name) for name in NUMERIC_COLUMNS]
    )
    return (
        histogram(values, values.columns)
        .groupBy("file_month", published_names[F.col("position")].alias("column_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            sum_or_zero("copies", where="value IS NULL").alias("null_count"),
            sum_or_zero("copies", where="value = 0").alias("zero_count"),
            sum_or_zero("copies", where="value < 0").alias("negative_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def undefined_codes(records: DataFrame) -> DataFrame:
    """Return codes missing from ``ALLOWED_VALUES``, each with its row count and first and last file month."""
    return (
        find_unaccepted_values(records, ALLOWED_VALUES, keep=[FILE_MONTH])
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(FILE_MONTH).alias("first_month"),
            F.max(FILE_MONTH).alias("last_month"),
        )
    )


def misfiled_trips(records: DataFrame) -> DataFrame:
    """Count each file's out-of-month rows by pickup month. These rows are excluded from silver."""
    months = records.select(
        F.col(FILE_MONTH).alias("file_month"),
        F.trunc(F.to_date(PICKUP), "month").alias("start"),
    )
    month_counts = materialize(
        histogram(months, months.columns).withColumn(
            PICKUP_MONTH, format_month("start")
        )
    )
    loaded_months = month_counts.select(
        F.col("file_month").alias(PICKUP_MONTH), F.lit(True).alias("held")
    ).distinct()
    return (
        month_counts.withColumn(
            "file_rows", F.sum("copies").over(Window.partitionBy("file_month"))
        )
        .filter(~F.equal_null(PICKUP_MONTH, "file_month"))
        .join(loaded_months, PICKUP_MONTH, "left")
        .select(
            "file_month",
            PICKUP_MONTH,
            F.col("copies").alias("row_count"),
            (F.col("copies") / F.col("file_rows")).alias("share_of_file"),
            (to_month_ordinal("file_month") - to_month_ordinal(PICKUP_MONTH)).alias(
                "months_late"
            ),
            F.isnotnull("held").alias("home_file_held"),
        )
    )


def lost_trips(records: DataFrame) -> DataFrame:
    """Summarize, per pickup month, the trips and billed amount lost by dropping misfiled records.

    A misfiled record is lost unless the file for its pickup month has a record with the same natural key. The small
    misfiled set is materialized first, so the much larger in-month set can be scanned for matches without a shuffle.
    """
    misfiled = histogram(
        with_labels(records.filter(~in_file_month())),
        [*TRIP_NATURAL_KEY, "is_valid_trip"],
    )
    misfiled, metrics = materialize_with_metrics(misfiled, rows=F.count("*"))
    in_month_keys = records.filter(in_file_month()).select(*TRIP_NATURAL_KEY)
    matched_keys = join_null_safe(
        in_month_keys,
        broadcast_if_small(misfiled, metrics["rows"]),
        TRIP_NATURAL_KEY,
        "left_semi",
    ).distinct()

    is_lost = F.isnull("has_twin")
    is_lost_and_valid = is_lost & F.col("is_valid_trip")
    return (
        join_null_safe(
            misfiled,
            matched_keys.withColumn("has_twin", F.lit(True)),
            TRIP_NATURAL_KEY,
            "left",
        )
        .groupBy(format_month(PICKUP).alias(PICKUP_MONTH))
        .agg(
            F.sum("copies").alias("misfiled_rows"),
            sum_or_zero("copies", where=is_lost).alias("lost_rows"),
            sum_or_zero("copies", where=is_lost_and_valid).alias("lost_valid_trips"),
            sum_or_zero("copies * total_amount", where=is_lost_and_valid).alias(
                "lost_billed"
            ),
        )
    )


def revenue_bridge(records: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Break down each file's rows and billed amount by ``REVENUE_BUCKET_CONDITIONS``, including empty buckets."""
    grouped_totals = (
        with_labels(records)
        .withColumns({"file_month": F.col(FILE_MONTH), "in_month": in_file_month()})
        .groupBy("file_month", "in_month", "is_valid_trip", "payment_type")
        .agg(F.count("*").alias("records"), F.sum("total_amount").alias("billed"))
    )
    assigned_bucket = F.coalesce(
        *(
            F.when(F.expr(condition), bucket)
            for bucket, condition in REVENUE_BUCKET_CONDITIONS.items()
        )
    )
    return (
        with_payment_flag(grouped_totals, payment_lookup)
        .withColumn("own_bucket", assigned_bucket)
        .withColumn("bucket", F.explode(F.lit(list(REVENUE_BUCKET_CONDITIONS))))
        .groupBy("file_month", "bucket")
        .agg(
            sum_or_zero("records", where="bucket = own_bucket").alias("row_count"),
            sum_or_zero("billed", where="bucket = own_bucket").alias("amount"),
        )
    )
