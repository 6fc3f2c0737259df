"""Route each record to the clean table, or to the quarantine table with a reason, so none is silently dropped."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.rules import ANOMALY_RULES, VALIDITY_RULES, Rule
from meterlake.logs import log
from meterlake.months import validate_months, collect_months
from meterlake.operators.combine import union_all
from meterlake.operators.labels import in_file_month, with_labels
from meterlake.schemas import FILE_MONTH, PICKUP, TRIP_COLUMNS, TableSpec
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.landing import file_name
from meterlake.sources.pending import PendingChange

CLEAN_TRIPS = TableSpec(
    "silver",
    "clean_trips",
    {**TRIP_COLUMNS, "source_file": "string", FILE_MONTH: "string"},
    month_column=FILE_MONTH,
)
QUARANTINED_TRIPS = TableSpec(
    "silver",
    "quarantined_trips",
    {
        **CLEAN_TRIPS.columns,
        "destination": "string",
        "invalid_reason": "string",
        "anomaly_reason": "string",
    },
    month_column=FILE_MONTH,
)


def with_destination(
    records: DataFrame,
    validity_rules: Sequence[Rule] = VALIDITY_RULES,
    anomaly_rules: Sequence[Rule] = ANOMALY_RULES,
) -> DataFrame:
    """Label the records and assign each the first matching ``destination``."""
    destination = (
        F.when(F.col(PICKUP).isNull(), "no_pickup")
        .when(~in_file_month(), "wrong_month")
        .when(~F.col("is_valid_trip"), "invalid")
        .when(F.col("is_anomaly"), "review")
        .otherwise("clean")
    )
    labelled = with_labels(records, validity_rules, anomaly_rules)
    return labelled.withColumns(
        {"destination": destination, "source_file": file_name(FILE_MONTH)}
    )


def route_records(
    lake: Lake,
    records: DataFrame,
    months: Iterable[str],
    validity_rules: Sequence[Rule] = VALIDITY_RULES,
    anomaly_rules: Sequence[Rule] = ANOMALY_RULES,
) -> None:
    """Overwrite the given file months in both the clean and quarantine tables.

    The records are scanned once per table, which is cheaper than caching or shuffling them.
    """
    months = validate_months(months)
    _get_pending_release(lake).finish()
    routed = with_destination(records, validity_rules, anomaly_rules)
    run_concurrently(
        lake.spark,
        lambda: lake.table(CLEAN_TRIPS).replace_months(
            routed.filter("destination = 'clean'"), months
        ),
        lambda: lake.table(QUARANTINED_TRIPS).replace_months(
            routed.filter("destination != 'clean'"), months
        ),
    )


def release(
    lake: Lake, validity_rules: Sequence[Rule], anomaly_rules: Sequence[Rule]
) -> list[str]:
    """Revalidate the quarantined records against relaxed rules and return the months that changed.

    Records that now pass are appended to the clean table without rewriting its existing files. The rest stay
    quarantined, with an updated destination and reasons. After an interruption, the next ``release`` or
    ``route_records`` call leaves each record in exactly one table.
    """
    pending = _get_pending_release(lake)
    recovered = pending.finish()
    status = F.struct("destination", "invalid_reason", "anomaly_reason")
    revalidated = with_destination(
        lake.table(QUARANTINED_TRIPS).read().withColumn("former", status),
        validity_rules,
        anomaly_rules,
    )
    if months := collect_months(
        revalidated.filter(status != F.col("former")), FILE_MONTH
    ):
        pending.prepare(revalidated, months)
    changed = sorted({*recovered, *pending.finish()})
    log.info("quarantine: judged %s anew", changed)
    return changed


def preview_release(
    lake: Lake, validity_rules: Sequence[Rule], anomaly_rules: Sequence[Rule]
) -> DataFrame:
    """Dry-run a release with these rules, returning ``rows_before`` and ``rows_released`` per file and destination."""
    records = read_routed_records(lake).withColumns(
        {"former": F.col("destination"), FILE_MONTH: F.col("file_month")}
    )
    is_released = F.expr("destination = 'clean' AND former != 'clean'")
    return (
        with_destination(records, validity_rules, anomaly_rules)
        .groupBy("file_month", "former")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_released).alias("rows_released"),
        )
        .withColumnRenamed("former", "destination")
    )


def read_routed_records(lake: Lake) -> DataFrame:
    """Return the union of the clean and quarantined records, with their ``file_month`` and ``destination``."""
    clean = lake.table(CLEAN_TRIPS).read().withColumn("destination", F.lit("clean"))
    return union_all([clean, lake.table(QUARANTINED_TRIPS).read()]).withColumnRenamed(
        FILE_MONTH, "file_month"
    )


def summary(lake: Lake) -> DataFrame:
    """Return the row count and pickup time range per file and destination."""
    return (
        read_routed_records(lake)
        .groupBy("file_month", "destination")
        .agg(
            F.count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def _get_pending_release(lake: Lake) -> PendingChange:
    def apply_release(revalidated: DataFrame, months: list[str], token: str) -> None:
        lake.table(CLEAN_TRIPS).append_once(
            revalidated.filter("destination = 'clean'"), token
        )
        lake.table(QUARANTINED_TRIPS).replace_months(
            revalidated.filter("destination != 'clean'"), months
        )

    return PendingChange(lake, "release", QUARANTINED_TRIPS, apply_release)
