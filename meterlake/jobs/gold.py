"""Gold layer: the staging view, dimensions, fact table and indicators, built in dependency order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import month_from_key
from meterlake.logs import log
from meterlake.months import validate_months, collect_months
from meterlake.operators import star
from meterlake.schemas import PICKUP_MONTH, SILVER_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake

STAGING_VIEW = "stg_trips"


def build(
    lake: Lake, months: Iterable[str] | None = None, full_refresh: bool = False
) -> None:
    """Update all gold tables from the given silver ``months``. See ``load_fact`` for the arguments."""
    rebuild_dimensions(lake)
    refresh_indicators(lake, load_fact(lake, months, full_refresh))


def create_staging_view(lake: Lake) -> None:
    """Create the view through which gold reads silver. It is not materialized and excludes the audit column."""
    columns = ", ".join(SILVER_COLUMNS)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {_get_staging_view_name(lake)} AS SELECT {columns} FROM {lake.silver.name}"
    )


def read_staged_trips(lake: Lake) -> DataFrame:
    """Read the current silver rows through the staging view, creating the view if it does not exist."""
    if not lake.spark.catalog.tableExists(_get_staging_view_name(lake)):
        create_staging_view(lake)
    return lake.spark.table(_get_staging_view_name(lake))


def rebuild_dimensions(lake: Lake) -> None:
    """Recreate the staging view and rebuild the three dimensions. Scans two columns across all of silver."""
    create_staging_view(lake)
    trips = read_staged_trips(lake)
    run_concurrently(
        lake.spark,
        lambda: lake.dim_date.overwrite(star.build_date_dimension(trips)),
        lambda: lake.dim_vendor.overwrite(star.build_vendor_dimension(trips)),
        lambda: lake.dim_payment_type.overwrite(
            star.build_payment_dimension(lake.payment_lookup.read())
        ),
    )


def load_fact(
    lake: Lake, months: Iterable[str] | None = None, full_refresh: bool = False
) -> list[str] | None:
    """Overwrite ``months`` of the fact table (default: all silver months). Call ``rebuild_dimensions`` first.

    The initial load and a ``full_refresh`` ignore ``months`` and recreate the table from all of silver, which also
    drops months that are no longer in silver. Returns the overwritten months, or None if the table was recreated.
    """
    trips = read_staged_trips(lake)
    max_dimension_rows = max(
        lake.dim_date.row_count(), lake.dim_payment_type.row_count()
    )
    dim_args = lake.dim_date.read(), lake.dim_payment_type.read(), max_dimension_rows
    if full_refresh or not lake.fact.months():
        lake.fact.recreate(star.build_trip_fact(trips, *dim_args), lake.silver.months())
        log.info("fact: recreated from all of silver")
        return None

    months = lake.silver.months() if months is None else validate_months(months)
    lake.fact.replace_months(
        star.build_trip_fact(trips.filter(F.col(PICKUP_MONTH).isin(months)), *dim_args),
        months,
    )
    log.info("fact: replaced %s", months)
    return months


def refresh_indicators(lake: Lake, months: Iterable[str] | None = None) -> None:
    """Recompute the stored indicators from the fact table, either in full or for the changed ``months``.

    No indicator spans multiple months, so an incremental refresh is exact. It also covers any month present in only
    one of the two tables, as happens after the initial load of the fact table.
    """
    if not lake.indicators.was_written():
        months = None
    elif months is not None:
        existing = collect_months(
            lake.indicators.read().select(month_from_key("year_month").alias("month")),
            "month",
        )
        months = validate_months(
            {*months, *set(existing).symmetric_difference(lake.fact.months())}
        )
    store_indicators(lake, lake.fact.read(months), months)


def store_indicators(
    lake: Lake, trips: DataFrame, months: list[str] | None = None
) -> None:
    """Compute and write the indicators for ``trips``. If ``months`` is given, all other months are preserved."""
    indicators = star.compute_vendor_month_indicators(trips)
    if months is not None:
        unchanged = lake.indicators.read().filter(
            ~month_from_key("year_month").isin(months)
        )
        # Without the hint, every incremental refresh would add another small file.
        indicators = indicators.unionByName(unchanged).hint("rebalance")
    lake.indicators.overwrite(indicators)


def indicator_report(lake: Lake) -> DataFrame:
    """Return the stored indicators ordered by vendor and month, with nulls last."""
    return lake.indicators.read().orderBy(*map(F.asc_nulls_last, star.INDICATOR_KEY))


def _get_staging_view_name(lake: Lake) -> str:
    return f"{lake.namespace('gold')}.{STAGING_VIEW}"
