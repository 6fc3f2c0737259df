"""Diff a corrected monthly file against the original. Files have no change markers and trips have no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows, sum_or_zero, sum_columns
from meterlake.months import collect_months
from meterlake.operators.combine import union_all
from meterlake.schemas import FILE_MONTH, RIDE_KEY, TRIP_COLUMNS

# Non-key columns, which a correction can change while still referring to the same ride.
AMENDABLE_COLUMNS = [name for name in TRIP_COLUMNS if name not in RIDE_KEY]


def diff_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return records whose occurrence count differs between two versions, for the months present in both.

    An amended trip appears as one removed record and one added record.
    """
    common_months = sorted(
        set(collect_months(old_df, FILE_MONTH))
        & set(collect_months(new_df, FILE_MONTH))
    )
    is_new = F.col("is_new")
    return (
        union_all(
            [
                old_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .filter(F.col(FILE_MONTH).isin(common_months))
        .groupBy(F.col(FILE_MONTH).alias("file_month"), *TRIP_COLUMNS)
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter("old_copies != new_copies")
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Summarize ``diff_records`` output by month and change type, with the effect on the billed total.

    A record is ``amended`` if its ride has exactly one version removed and one added; ``changed_columns`` lists the
    differences. With several removed or added versions the pairing is ambiguous, so they count as ``withdrawn``
    and ``added``.
    """
    amended_count = F.when(F.col("is_clear"), F.least("withdrawn", "added")).otherwise(
        0
    )
    billed_before, billed_after = (
        amended_count * F.nvl(f"{side}.total_amount", F.lit(0))
        for side in ("before", "after")
    )
    changed_columns = [
        F.when(~F.equal_null(f"before.{name}", f"after.{name}"), name)
        for name in AMENDABLE_COLUMNS
    ]
    change_rows = explode_rows(
        {
            "change": F.lit("amended"),
            "changed_columns": F.concat_ws(", ", *changed_columns),
            "records": amended_count,
            "billed_change": billed_after - billed_before,
        },
        {
            "change": F.lit("withdrawn"),
            "changed_columns": F.lit(None),
            "records": F.col("withdrawn") - amended_count,
            "billed_change": billed_before - F.col("withdrawn_billed"),
        },
        {
            "change": F.lit("added"),
            "changed_columns": F.lit(None),
            "records": F.col("added") - amended_count,
            "billed_change": F.col("added_billed") - billed_after,
        },
    )
    return (
        _aggregate_changes_by_ride(changes)
        .select("file_month", change_rows)
        .filter(F.col("records") > 0)
        .groupBy("file_month", "change", "changed_columns")
        .agg(*sum_columns("records", "billed_change"))
    )


def _aggregate_changes_by_ride(changes: DataFrame) -> DataFrame:
    count_delta = F.col("new_copies") - F.col("old_copies")
    was_withdrawn = count_delta < 0
    was_added = count_delta > 0
    return changes.groupBy("file_month", *RIDE_KEY).agg(
        sum_or_zero(-count_delta, where=was_withdrawn).alias("withdrawn"),
        sum_or_zero(count_delta, where=was_added).alias("added"),
        sum_or_zero(-count_delta * F.col("total_amount"), where=was_withdrawn).alias(
            "withdrawn_billed"
        ),
        sum_or_zero(count_delta * F.col("total_amount"), where=was_added).alias(
            "added_billed"
        ),
        ((F.count_if(was_withdrawn) == 1) & (F.count_if(was_added) == 1)).alias(
            "is_clear"
        ),
        F.max(F.when(was_withdrawn, F.struct(*AMENDABLE_COLUMNS))).alias("before"),
        F.max(F.when(was_added, F.struct(*AMENDABLE_COLUMNS))).alias("after"),
    )
