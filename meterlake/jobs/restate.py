"""Revenue restatement. Edits to the payment lookup do not affect stored revenue until this job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.errors import DataError
from meterlake.functions.clock import to_month_key
from meterlake.functions.columns import sum_or_zero
from meterlake.jobs import gold, silver
from meterlake.logs import log
from meterlake.months import collect_months
from meterlake.operators.combine import join_null_safe
from meterlake.operators.labels import filter_valid, with_payment_flag
from meterlake.operators.ordering import histogram
from meterlake.operators.star import INDICATOR_KEY
from meterlake.schemas import PICKUP_MONTH
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize


def run(lake: Lake) -> DataFrame:
    """Relabel the months whose payment flags differ from the stored lookup, and propagate the changes to gold.

    Returns, per vendor and month, the number of valid trips that started or stopped counting as revenue, and the
    revenue before and after. Months that contain no changed payment code are not rewritten. If the job fails after
    overwriting silver, ``catch_up.run`` completes the update.
    """
    usage, before = run_concurrently(
        lake.spark,
        lambda: materialize(_aggregate_payment_code_usage(lake)),
        lake.indicators.copy,
    )

    months = collect_months(
        usage.filter("was_valid IS DISTINCT FROM is_valid_payment"), PICKUP_MONTH
    )
    if missing := sorted(set(months) - set(lake.bronze.months())):
        raise DataError(
            f"bronze no longer holds {', '.join(missing)}, so restating would empty them in silver"
        )
    log.info("restating %s", months)
    silver.build(lake, months)
    gold.build(lake, months)
    return _compare_indicators(before, lake.indicators.read(), usage)


def _aggregate_payment_code_usage(lake: Lake) -> DataFrame:
    """Count trips per vendor, month and payment code, with the stored flag (``was_valid``) and the lookup's flag."""
    trips = lake.silver.read().withColumnRenamed("is_valid_payment", "was_valid")
    trip_counts = histogram(
        trips, ["vendor_id", PICKUP_MONTH, "payment_type", "was_valid", "is_valid_trip"]
    )
    return with_payment_flag(trip_counts, lake.payment_lookup.read())


def _compare_indicators(
    before: DataFrame, after: DataFrame, usage: DataFrame
) -> DataFrame:
    changes = (
        filter_valid(usage)
        .groupBy("vendor_id", to_month_key(PICKUP_MONTH).alias("year_month"))
        .agg(
            sum_or_zero(
                "copies", where="is_valid_payment AND was_valid IS NOT TRUE"
            ).alias("trips_gained"),
            sum_or_zero(
                "copies", where="was_valid AND is_valid_payment IS NOT TRUE"
            ).alias("trips_lost"),
        )
    )
    baseline = before.selectExpr(
        *INDICATOR_KEY, "total_valid_revenue AS revenue_before"
    )
    comparison = join_null_safe(
        join_null_safe(after, changes, INDICATOR_KEY, "left"),
        baseline,
        INDICATOR_KEY,
        "left",
    )
    return comparison.selectExpr(
        *INDICATOR_KEY,
        "total_trips",
        "trips_gained",
        "trips_lost",
        "revenue_before",
        "total_valid_revenue AS revenue_after",
    )
