"""Reproducible trip samples and the metrics estimated from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import to_month_key
from meterlake.functions.columns import sum_or_zero, sum_where
from meterlake.operators.labels import filter_valid
from meterlake.operators.sampling import sample_with_counts, stratified_sample
from meterlake.schemas import DROPOFF, PICKUP, PICKUP_MONTH, ROUTE_COLUMNS

AUDIT_STRATA = ("vendor_id", PICKUP_MONTH, "is_valid_trip")


def trips_to_audit(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` trips, stratified by vendor, month and validity, with at least one per stratum."""
    audit_df = trips.select(
        *AUDIT_STRATA, PICKUP, DROPOFF, *ROUTE_COLUMNS, "total_amount"
    )
    return stratified_sample(audit_df, AUDIT_STRATA, one_in, seed)


def indicator_preview(trips: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Estimate monthly trip count, revenue and mean total amount from a Bernoulli sample of valid trips."""
    amounts_df = filter_valid(trips).select(
        PICKUP_MONTH, "total_amount", "valid_revenue"
    )
    sample_df = sample_with_counts(amounts_df, 1 / one_in, seed)
    mean_amount = F.sum(F.expr("copies * total_amount")) / sum_where(
        "copies", "total_amount IS NOT NULL"
    )
    return sample_df.groupBy(to_month_key(PICKUP_MONTH).alias("year_month")).agg(
        F.sum("copies").alias("sampled_trips"),
        (one_in * F.sum("copies")).alias("estimated_trips"),
        (one_in * sum_or_zero("copies * valid_revenue")).alias("estimated_revenue"),
        mean_amount.alias("estimated_ticket"),
    )
