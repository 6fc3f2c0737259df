"""Price/mix decomposition of changes in the average ticket: route prices versus shifts in trips between routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import to_month_key, to_month_ordinal
from meterlake.functions.columns import explode_rows, sum_or_zero, sum_columns
from meterlake.operators.labels import filter_valid
from meterlake.schemas import PICKUP_MONTH, ROUTE_COLUMNS


def ticket_change(trips: DataFrame) -> DataFrame:
    """Decompose each vendor's change in average ticket from the previous calendar month into price and mix factors.

    Uses a Paasche index: trips are repriced at their route's previous-month average, or keep their own total on a new
    route. The product of the two factors is the ratio of the average tickets. Trips are pre-aggregated by route before
    the only large shuffle, and each route's totals are then emitted for both their own month and the next.
    """
    route_totals = (
        filter_valid(trips)
        .filter("total_amount IS NOT NULL")
        .groupBy("vendor_id", *ROUTE_COLUMNS, PICKUP_MONTH)
        .agg(F.count("*").alias("count"), F.sum("total_amount").alias("total"))
    )
    month = to_month_ordinal(PICKUP_MONTH)
    null = F.lit(None)
    sum_cols = "trips", "billed", "former_trips", "former_billed"
    columns = "month", "year_month", *sum_cols
    current_row = dict(
        zip(columns, [month, to_month_key(PICKUP_MONTH), "count", "total", null, null])
    )
    lagged_row = dict(zip(columns, [month + 1, null, null, null, "count", "total"]))
    route_months = (
        route_totals.select(
            "vendor_id", *ROUTE_COLUMNS, explode_rows(current_row, lagged_row)
        )
        .groupBy("vendor_id", *ROUTE_COLUMNS, "month")
        .agg(F.max("year_month").alias("year_month"), *sum_columns(*sum_cols))
    )

    billed_at_old_prices = F.expr(
        "coalesce(trips * (former_billed / former_trips), billed)"
    )
    monthly = route_months.groupBy("vendor_id", "month").agg(
        F.max("year_month").alias("year_month"),
        F.sum("trips").alias("trips"),
        sum_or_zero("trips", where="former_trips > 0").alias("matched_trips"),
        (F.sum("billed") / F.sum("trips")).alias("avg_ticket"),
        (F.sum("former_billed") / F.sum("former_trips")).alias("previous_ticket"),
        (F.sum(billed_at_old_prices) / F.sum("trips")).alias("ticket_at_old_prices"),
    )
    factors = {
        "price_factor": F.try_divide("avg_ticket", "ticket_at_old_prices"),
        "mix_factor": F.try_divide("ticket_at_old_prices", "previous_ticket"),
    }
    return (
        monthly.filter("avg_ticket IS NOT NULL AND previous_ticket IS NOT NULL")
        .drop("month")
        .withColumns(factors)
    )
