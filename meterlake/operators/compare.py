"""Compare two large tables that have no primary key, without shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import sum_columns
from meterlake.functions.hashing import fingerprint


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the groups in which two tables with the same schema differ in their rows or duplicate counts.

    Each side is aggregated to a row count and a sum of 64-bit row hashes per group. Unlike a count alone, this
    detects changed values, and unlike an XOR checksum, it does not let duplicate rows cancel out.
    """
    checksum = F.sum(fingerprint(left.columns).cast("decimal(20, 0)"))
    left_totals, negated_right_totals = (
        df.groupBy(*by).agg(
            (sign * F.count("*")).alias("rows"), (sign * checksum).alias("checksum")
        )
        for df, sign in ((left, 1), (right, -1))
    )
    return (
        left_totals.unionByName(negated_right_totals)
        .groupBy(*by)
        .agg(*sum_columns("rows", "checksum"))
        .filter("rows != 0 OR checksum != 0")
        .select(*by)
    )
