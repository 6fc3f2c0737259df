"""Registries of queries, reports, streams and models. A report has the same name for a lake and for an extract."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from meterlake.audits import (
    deliveries,
    distributions,
    layouts,
    records,
    redeliveries,
    resent,
    reversals,
    vendors,
)
from meterlake.audits import queries as audit_queries
from meterlake.estimates import queries as estimate_queries
from meterlake.estimates import samples, sketches
from meterlake.jobs import (
    bronze,
    compaction,
    gold,
    journal,
    lookup,
    quarantine,
    reconcile,
    silver,
)
from meterlake.models import predictions, tariff, unusual
from meterlake.models import queries as model_queries
from meterlake.operators.labels import label_trips
from meterlake.plans import governance, ingestion, labelling, modelling, runs
from meterlake.reports import demand, prices, revenue, robust
from meterlake.reports import queries as report_queries
from meterlake.schemas import CORE_TABLES, FILE_MONTH
from meterlake.sources.lake import Lake
from meterlake.sources.landing import LandingZone
from meterlake.streaming import aggregates, editions, layers, replays
from meterlake.zones import communities, profiles, rank, travel
from meterlake.zones import queries as zone_queries

ExtractQuery = Callable[[SparkSession, str], DataFrame]
LakeReport = Callable[[Lake, list[str] | None], DataFrame]
LandingReport = Callable[[Lake, LandingZone, list[str]], DataFrame]


def _collect_public_functions(*modules: ModuleType) -> dict[str, ExtractQuery]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _make_bronze_report(report_fn: Callable[[DataFrame], DataFrame]) -> LakeReport:
    return lambda lake, months: report_fn(lake.bronze.read(months))


def _make_silver_report(report_fn: Callable[[DataFrame], DataFrame]) -> LakeReport:
    return lambda lake, months: report_fn(lake.silver.read(months))


def _revenue_bridge(lake: Lake, months: list[str] | None) -> DataFrame:
    return deliveries.revenue_bridge(
        lake.bronze.read(months), lake.payment_lookup.read()
    )


def _payment_mix(lake: Lake, months: list[str] | None) -> DataFrame:
    return revenue.payment_mix(lake.silver.read(months), lake.payment_lookup.read())


def _landed_layouts(lake: Lake, landing: LandingZone, months: list[str]) -> DataFrame:
    return layouts.detect_schema_drift(lake.spark, landing.read_by_layout(months))


def _landed_changes(lake: Lake, landing: LandingZone, months: list[str]) -> DataFrame:
    return redeliveries.diff_records(lake.bronze.read(months), landing.records(months))


def _landed_change_summary(
    lake: Lake, landing: LandingZone, months: list[str]
) -> DataFrame:
    return redeliveries.summarize_changes(_landed_changes(lake, landing, months))


def _landed_unknown_members(
    lake: Lake, landing: LandingZone, months: list[str]
) -> DataFrame:
    dimensions = (
        lake.dim_date.read(),
        lake.dim_vendor.read(),
        lake.dim_payment_type.read(),
    )
    return vendors.find_missing_dimension_keys(
        label_trips(landing.records(months)), *dimensions
    )


# Queries with the signature (spark, extract_folder): pipelines that run in a scratch lake, and analyses.
PIPELINE_QUERIES = _collect_public_functions(
    ingestion, labelling, modelling, runs, governance, replays
)
ANALYSIS_QUERIES = _collect_public_functions(
    audit_queries, report_queries, estimate_queries, zone_queries, model_queries
)
EXTRACT_QUERIES = {**PIPELINE_QUERIES, **ANALYSIS_QUERIES}

# Summaries of a lake's stored tables. These always cover the whole lake.
LAKE_SUMMARIES: dict[str, Callable[[Lake], DataFrame]] = {
    "monthly_indicators": gold.indicator_report,
    "vendor_share_trend": lambda lake: revenue.vendor_share_trend(
        lake.indicators.read()
    ),
    "check_results": lambda lake: lake.check_results.read(),
    "runs": journal.history,
    "loaded_files": lambda lake: lake.table(bronze.LOADED_FILES)
    .read()
    .orderBy(FILE_MONTH),
    "quality_report": silver.build_report,
    "lookup_edits": lambda lake: lake.table(lookup.EDIT_REPORT)
    .read()
    .orderBy("batch_id"),
    "silver_files": compaction.file_report,
    "layer_counts": reconcile.rows_per_layer,
    "layer_figures": reconcile.monthly_figures,
    "gold_counts": reconcile.gold_counts,
    "quarantine": quarantine.summary,
    "approx_distinct_trips": sketches.distinct_estimates,
}

# Reports on a lake's trips, optionally filtered by month.
LAKE_REPORTS: dict[str, LakeReport] = {
    "label_trip_validity": _make_bronze_report(records.validity_verdicts),
    "label_trip_anomalies": _make_bronze_report(records.anomaly_verdicts),
    "check_unique": _make_bronze_report(records.repeated_rides),
    "check_not_null": _make_bronze_report(records.incomplete_records),
    "check_accepted_values": _make_bronze_report(deliveries.undefined_codes),
    "profile_raw_columns": _make_bronze_report(deliveries.column_profile),
    "misfiled_trips": _make_bronze_report(deliveries.misfiled_trips),
    "lost_trips": _make_bronze_report(deliveries.lost_trips),
    "revenue_bridge": _revenue_bridge,
    "quality_summary": _make_silver_report(silver.quality_summary),
    "check_range": _make_silver_report(records.negative_values),
    "rule_hits": _make_silver_report(vendors.rule_hits),
    "fare_component_gaps": _make_silver_report(vendors.fare_component_gaps),
    "vendor_feed_gaps": _make_silver_report(vendors.feed_gaps),
    "daily_volume_alerts": _make_silver_report(distributions.daily_volume_alerts),
    "monthly_drift": _make_silver_report(distributions.monthly_drift),
    "anomaly_limit_sweep": _make_silver_report(distributions.anomaly_limit_sweep),
    "route_fare_outliers": _make_silver_report(distributions.route_fare_outliers),
    "match_reversals": _make_silver_report(reversals.match_reversals),
    "net_revenue": _make_silver_report(reversals.net_revenue),
    "link_resent_trips": _make_silver_report(resent.resent_clusters),
    "indicator_rollup": _make_silver_report(revenue.indicator_rollup),
    "explain_ticket_change": _make_silver_report(prices.ticket_change),
    "daily_indicators": _make_silver_report(revenue.daily_indicators),
    "payment_mix": _payment_mix,
    "ticket_percentiles": _make_silver_report(robust.ticket_percentiles),
    "clipped_mean_distance": _make_silver_report(robust.clipped_means),
    "weekday_hour_profile": _make_silver_report(demand.weekday_hour_profile),
    "top_routes": _make_silver_report(demand.top_routes),
    "zone_net_flow": _make_silver_report(demand.zone_net_flow),
    "peak_concurrent_trips": _make_silver_report(demand.peak_concurrent_trips),
    "approx_trip_percentiles": _make_silver_report(sketches.percentile_estimates),
    "approx_frequent_routes": _make_silver_report(sketches.frequent_routes),
    "audit_sample": _make_silver_report(samples.trips_to_audit),
    "sampled_indicators": _make_silver_report(samples.indicator_preview),
    "zone_flow_rank": _make_silver_report(rank.flow_ranks),
    "zone_travel_times": _make_silver_report(travel.quickest_times),
    "zone_communities": _make_silver_report(communities.service_areas),
    "cluster_zone_profiles": _make_silver_report(profiles.rhythm_clusters),
    "fit_fare_model": _make_silver_report(tariff.monthly_tariffs),
    "score_unusual_trips": _make_silver_report(unusual.rank_unusual),
}

# Reports on monthly files in the landing zone, used to decide whether to load them.
LANDING_REPORTS: dict[str, LandingReport] = {
    "schema_drift_report": _landed_layouts,
    "profile_raw_columns": lambda _lake, landing, months: deliveries.column_profile(
        landing.records(months)
    ),
    "redelivery_diff": _landed_changes,
    "redelivery_summary": _landed_change_summary,
    "check_relationships": _landed_unknown_members,
}

STREAMS = {
    "bronze_ingest": layers.start_bronze,
    "silver_labels": layers.start_silver,
    "trip_keys": layers.start_trip_keys,
    "monthly_indicators": aggregates.start_indicators,
    "zone_hourly_demand": aggregates.start_zone_demand,
    "quality_alerts": aggregates.start_quality_alerts,
    "late_trips": aggregates.start_late_trips,
    "month_replacement": editions.start_month_replacement,
}

PREDICTORS = {
    "trip_duration": predictions.DURATION_MODEL,
    "card_tip": predictions.CARD_TIP_MODEL,
    "invalid_payment": predictions.PAYMENT_RISK_MODEL,
}

# Tables that exist only after their job or stream has run.
OPTIONAL_TABLES = (
    bronze.LOADED_FILES,
    bronze.REPLACED_VERSIONS,
    lookup.EDIT_REPORT,
    silver.QUALITY_REPORT,
    silver.OUT_OF_MONTH_TRIPS,
    quarantine.CLEAN_TRIPS,
    quarantine.QUARANTINED_TRIPS,
    sketches.DISTINCT_SKETCHES,
    layers.KEYED_TRIPS,
    aggregates.ZONE_HOURS,
    aggregates.QUALITY_ALERTS,
    aggregates.DAILY_ARRIVALS,
    aggregates.SIDE_OUTPUT_TRIPS,
    editions.DELIVERED_VERSIONS,
)


def register_stored_tables(lake: Lake) -> None:
    """Register the lake's existing tables and its staging view for SQL queries in this session."""
    for spec in (*CORE_TABLES, *filter(lake.holds, OPTIONAL_TABLES)):
        lake.table(spec)
    gold.read_staged_trips(lake)
