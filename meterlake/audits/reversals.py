"""Audits of charges reversed by a record with negated amounts.

The validity rules reject the negative record but keep the original charge, so the KPIs include revenue that was
refunded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import to_month_key
from meterlake.functions.columns import sum_or_zero
from meterlake.operators.combine import possible_matches
from meterlake.schemas import PICKUP_MONTH, RIDE_KEY


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count charges and reversals for each reversed ride and amount, matching them one-to-one."""
    matched_count = F.least("charges", "reversals")
    candidate_trips = possible_matches(
        trips, trips.filter("total_amount < 0"), RIDE_KEY
    )
    return (
        _count_charges_and_reversals(
            candidate_trips, is_charge=F.col("total_amount") > 0
        )
        .filter(F.col("reversals") > 0)
        .drop(PICKUP_MONTH)
        .withColumns(
            {
                "matched": matched_count,
                "unmatched_reversals": F.col("reversals") - matched_count,
            }
        )
    )


def net_revenue(trips: DataFrame) -> DataFrame:
    """Compute each vendor's monthly KPI revenue net of reversed and duplicate charges.

    For a given ride and amount, each reversal cancels one charge. One remaining charge counts as net revenue, and
    any others are duplicates.
    """
    charge_count = F.col("charges")
    unreversed_count = F.greatest(charge_count - F.col("reversals"), F.lit(0))
    net_count = F.least(unreversed_count, F.lit(1))

    def sum_revenue(count: Column) -> Column:
        return sum_or_zero(F.col("amount") * count, where=count > 0)

    return (
        _count_charges_and_reversals(
            trips, is_charge=F.col("is_valid_trip") & (F.col("valid_revenue") > 0)
        )
        .filter(charge_count > 0)
        .groupBy("vendor_id", to_month_key(PICKUP_MONTH).alias("year_month"))
        .agg(
            sum_revenue(charge_count).alias("reported_revenue"),
            sum_revenue(charge_count - unreversed_count).alias("reversed_revenue"),
            sum_revenue(unreversed_count - net_count).alias("repeated_revenue"),
            sum_revenue(net_count).alias("net_revenue"),
        )
    )


def _count_charges_and_reversals(trips: DataFrame, is_charge: Column) -> DataFrame:
    """Count charges and reversals per ride and amount. Unlike a join, this combines duplicates before the shuffle."""
    return (
        trips.filter(F.col("total_amount") != 0)
        .groupBy(*RIDE_KEY, PICKUP_MONTH, F.abs("total_amount").alias("amount"))
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(F.col("total_amount") < 0).alias("reversals"),
        )
    )
