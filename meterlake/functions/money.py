"""Monetary amounts derived from a trip's charges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import CHARGE_COLUMNS


def valid_revenue() -> Column:
    """Return the total amount if the payment counts as revenue, otherwise 0. Trip validity is not considered."""
    return F.when(F.col("is_valid_payment"), F.col("total_amount")).otherwise(0.0)


def unitemised_amount() -> Column:
    """Return the total amount minus the itemised charges, treating null charges as 0."""
    itemised_sum = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGE_COLUMNS)
    return F.expr(f"total_amount - ({itemised_sum})")
