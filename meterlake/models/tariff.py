"""Estimate each month's effective tariff from its metered trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.rules import MAX_PLAUSIBLE_MILES, MAX_PLAUSIBLE_MINUTES
from meterlake.operators.labels import filter_valid
from meterlake.schemas import PICKUP_MONTH

METERED_RATE_CODE = 1
# Relative tolerance: smaller fractions of the variance are treated as floating-point error.
EPSILON = 1e-12


def monthly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * distance + per_minute * duration`` to each month by least squares.

    The fit depends only on means and covariances, so all months are solved in one aggregation using Cramer's rule.
    The coefficients are null if distance and duration are collinear or either is constant.
    """
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration_minutes")
    fare = F.col("fare_amount")
    metered_df = (
        filter_valid(trips)
        .filter((F.col("rate_code_id") == METERED_RATE_CODE) & (fare > 0))
        .filter((miles > 0) & (miles < MAX_PLAUSIBLE_MILES))
        .filter((minutes > 0) & (minutes < MAX_PLAUSIBLE_MINUTES))
    )

    cov = F.covar_pop
    variance_product = cov(miles, miles) * cov(minutes, minutes)
    determinant = variance_product - cov(miles, minutes) ** 2
    determinant = F.when(determinant > EPSILON * variance_product, determinant)
    per_mile = (
        cov(miles, fare) * cov(minutes, minutes)
        - cov(minutes, fare) * cov(miles, minutes)
    ) / determinant
    per_minute = (
        cov(minutes, fare) * cov(miles, miles) - cov(miles, fare) * cov(miles, minutes)
    ) / determinant
    residual_variance = (
        cov(fare, fare) - per_mile * cov(miles, fare) - per_minute * cov(minutes, fare)
    )

    return metered_df.groupBy(PICKUP_MONTH).agg(
        F.count("*").alias("trips"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(residual_variance < EPSILON * cov(fare, fare), 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )
