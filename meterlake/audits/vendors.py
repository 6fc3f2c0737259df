"""Per-vendor feed audits. Inputs are labelled trips from the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import MICROS_PER_SECOND, to_date_key, to_epoch_micros
from meterlake.functions.columns import sum_or_zero
from meterlake.functions.money import unitemised_amount
from meterlake.functions.rules import ANOMALY_RULES, VALIDITY_RULES
from meterlake.operators.checks import find_orphans
from meterlake.operators.combine import union_all
from meterlake.operators.labels import filter_valid
from meterlake.operators.ordering import histogram
from meterlake.schemas import PICKUP, PICKUP_MONTH

ALL_RULES = (*VALIDITY_RULES, *ANOMALY_RULES)
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def rule_hits(trips: DataFrame) -> DataFrame:
    """Count how often each rule fires per vendor and month, and how often it is the only rule that fires.

    Trips are pre-aggregated by their combination of rule results, so only a few rows need to be unpivoted.
    """
    rule_flags = trips.select(
        "vendor_id",
        PICKUP_MONTH,
        *(rule.fires().alias(rule.name) for rule in ALL_RULES),
    )
    hit_count = sum_or_zero("copies", where="fired")
    return (
        histogram(rule_flags, rule_flags.columns)
        .withColumn(
            "is_alone", sum(F.col(rule.name).cast("int") for rule in ALL_RULES) == 1
        )
        .unpivot(
            ["vendor_id", PICKUP_MONTH, "copies", "is_alone"],
            None,
            "rule_name",
            "fired",
        )
        .groupBy("vendor_id", PICKUP_MONTH, "rule_name")
        .agg(
            hit_count.alias("hits"),
            sum_or_zero("copies", where="fired AND is_alone").alias("sole_hits"),
            (hit_count / F.sum("copies")).alias("hit_rate"),
        )
    )


def fare_component_gaps(trips: DataFrame) -> DataFrame:
    """Summarize valid trips billed above or below their itemised charges, to the cent, per vendor and month.

    A sum of cents is null if extreme amounts cause it to overflow a bigint.
    """
    discrepancy = unitemised_amount()
    cents = F.col("cents")
    is_overbilled = F.col("is_over")
    return (
        filter_valid(trips)
        .filter(F.isnotnull("total_amount"))
        .withColumns(
            {
                "is_over": discrepancy > 0,
                "cents": F.floor(F.abs(discrepancy) * 100 + 0.5),
            }
        )
        .groupBy("vendor_id", PICKUP_MONTH)
        .agg(
            F.count("*").alias("trips"),
            F.count_if((cents > 0) & is_overbilled).alias("over_trips"),
            F.count_if((cents > 0) & ~is_overbilled).alias("under_trips"),
            F.try_sum(F.when(is_overbilled, cents).otherwise(0)).alias("over_cents"),
            F.try_sum(F.when(~is_overbilled, cents).otherwise(0)).alias("under_cents"),
        )
    )


def feed_gaps(trips: DataFrame, longer_than_hours: int = 2) -> DataFrame:
    """Return gaps longer than ``longer_than_hours`` between each vendor's consecutive pickups.

    Such a gap cannot fall within a single clock hour, so only the first and last pickup of each hour are needed.
    This limits each vendor's window partition to one row per hour.
    """
    if longer_than_hours < 1:
        raise ValueError(
            "gaps shorter than an hour cannot be found from hourly extremes"
        )
    previous_pickup = F.lag("last_pickup").over(
        Window.partitionBy("vendor_id").orderBy("first_pickup")
    )
    gap_micros = to_epoch_micros("gap_end") - to_epoch_micros("gap_start")
    return (
        trips.filter(F.isnotnull("vendor_id"))
        .groupBy("vendor_id", "pickup_date", F.hour(PICKUP))
        .agg(F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))
        .select(
            "vendor_id",
            previous_pickup.alias("gap_start"),
            F.col("first_pickup").alias("gap_end"),
        )
        .filter(gap_micros > longer_than_hours * 60 * MICROS_PER_MINUTE)
        .withColumn("gap_minutes", gap_micros / MICROS_PER_MINUTE)
    )


def find_missing_dimension_keys(
    trips: DataFrame,
    dim_date: DataFrame,
    dim_vendor: DataFrame,
    dim_payment_type: DataFrame,
) -> DataFrame:
    """Return date, vendor and payment keys in ``trips`` that are missing from the dimensions, with trip counts."""
    dimensions = {
        "date_id": dim_date,
        "vendor_id": dim_vendor,
        "payment_type": dim_payment_type,
    }
    dimension_keys = union_all(
        dim_df.unpivot([], key, "column_name", "orphan_value")
        for key, dim_df in dimensions.items()
    )
    foreign_keys = (
        histogram(trips, [PICKUP_MONTH, "pickup_date", "vendor_id", "payment_type"])
        .withColumn("date_id", to_date_key("pickup_date"))
        .unpivot(
            [PICKUP_MONTH, "copies"], list(dimensions), "column_name", "orphan_value"
        )
        .groupBy("column_name", "orphan_value")
        .agg(
            F.sum("copies").alias("orphan_rows"),
            F.min(PICKUP_MONTH).alias("first_month"),
        )
    )
    return find_orphans(foreign_keys, dimension_keys, ["column_name", "orphan_value"])
