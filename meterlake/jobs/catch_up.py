"""Detect the months in which a layer is out of sync with its upstream layer, and reload only those.

Layers go stale when a file is force-loaded into bronze only, the payment lookup is edited, or an interrupted job is
never rerun. Row counts would miss a corrected file that only changes values, so the contents are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from meterlake.functions.clock import to_date_key
from meterlake.jobs import bronze, gold, silver
from meterlake.logs import log
from meterlake.months import collect_months
from meterlake.operators import star
from meterlake.operators.compare import find_mismatched_groups
from meterlake.operators.labels import to_silver
from meterlake.schemas import PICKUP_MONTH
from meterlake.sources.lake import Lake


@dataclass(frozen=True)
class ReloadedMonths:
    """The stale months that were reloaded in each layer."""

    silver: list[str]
    fact: list[str]


def run(lake: Lake) -> ReloadedMonths:
    """Sync silver and all gold tables with bronze and the payment lookup, rewriting only stale months."""
    silver_months = silver.build(lake, find_stale_silver_months(lake))
    fact_months = find_stale_fact_months(lake)
    gold.rebuild_dimensions(lake)
    gold.load_fact(lake, fact_months)
    gold.refresh_indicators(lake)
    log.info("caught up: silver %s, fact %s", silver_months, fact_months)
    return ReloadedMonths(silver_months, fact_months)


def find_stale_silver_months(lake: Lake) -> list[str]:
    """Return the months whose bronze trips, labelled with the current rules and lookup, differ from silver.

    A month withdrawn by an empty file is treated as having no trips. A month retired from bronze cannot be
    rebuilt, so it is not checked.
    """
    expected = to_silver(lake.bronze.read(), lake.payment_lookup.read())
    actual = lake.silver.read(bronze.list_loaded_months(lake)).select(*expected.columns)
    return collect_months(
        find_mismatched_groups(expected, actual, [PICKUP_MONTH]), PICKUP_MONTH
    )


def find_stale_fact_months(lake: Lake) -> list[str]:
    """Return the months in which the fact table differs from silver, ignoring the surrogate key to avoid a shuffle."""
    actual = lake.fact.read().drop("trip_sk")
    expected = (
        star.with_payment_key(lake.silver.read(), lake.payment_lookup.read())
        .withColumn("date_id", to_date_key("pickup_date"))
        .select(*actual.columns)
    )
    return collect_months(
        find_mismatched_groups(expected, actual, [PICKUP_MONTH]), PICKUP_MONTH
    )
