"""Entry points that run each audit against the tables of an extract."""

from __future__ import annotations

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
from meterlake.operators import star
from meterlake.operators.conform import normalize_names
from meterlake.operators.labels import label_trips
from meterlake.sources.extract import Extract, to_landing_schema


def label_trip_validity(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Label every record, before the month filter, with its rejection reasons under the five validity rules."""
    return records.validity_verdicts(Extract(spark, extract_folder).records())


def label_trip_anomalies(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Label every record with the results of the four anomaly rules. An anomaly does not make a record invalid."""
    return records.anomaly_verdicts(Extract(spark, extract_folder).records())


def check_unique(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find duplicate combinations of vendor, timestamps and zones, which rule these out as a unique trip key."""
    return records.repeated_rides(Extract(spark, extract_folder).records())


def check_not_null(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return one row per record and null column, for the columns that the star schema requires."""
    return records.incomplete_records(Extract(spark, extract_folder).records())


def check_range(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find negative amounts and passenger counts in valid trips."""
    return records.negative_values(Extract(spark, extract_folder).trips())


def check_accepted_values(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find vendor IDs, rate codes and flags missing from the data dictionary, and when each first appeared."""
    return deliveries.undefined_codes(Extract(spark, extract_folder).records())


def check_relationships(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find dates, vendors and payment codes in incoming files that are missing from the initial load's dimensions."""
    extract = Extract(spark, extract_folder)
    existing_trips = extract.trips()
    return vendors.find_missing_dimension_keys(
        label_trips(extract.incoming_records()),
        star.build_date_dimension(existing_trips),
        star.build_vendor_dimension(existing_trips),
        star.build_payment_dimension(extract.payment_codes()),
    )


def schema_drift_report(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Report each file's drift from the current schema and the values that ingestion would lose."""
    extract = Extract(spark, extract_folder)
    return layouts.detect_schema_drift(
        spark,
        [
            to_landing_schema(extract.legacy_trips()),
            to_landing_schema(extract.raw_trips()),
        ],
    )


def profile_raw_columns(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Profile every numeric column of every file to surface null spikes and invalid values."""
    return deliveries.column_profile(Extract(spark, extract_folder).records())


def misfiled_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Count the rows dropped between bronze and silver by file month and pickup month."""
    return deliveries.misfiled_trips(Extract(spark, extract_folder).records())


def lost_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Report the trips and billed amount missing from each month because they appear only in another month's file."""
    return deliveries.lost_trips(Extract(spark, extract_folder).records())


def revenue_bridge(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Reconcile each file's billed amount to KPI revenue, broken down by exclusion reason."""
    extract = Extract(spark, extract_folder)
    return deliveries.revenue_bridge(extract.records(), extract.payment_codes())


def redelivery_diff(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the records that each corrected file removes or adds, comparing raw values exactly."""
    extract = Extract(spark, extract_folder)
    old_df = normalize_names(to_landing_schema(extract.raw_trips()))
    new_df = normalize_names(to_landing_schema(extract.finished_incoming_trips()))
    return redeliveries.diff_records(old_df, new_df)


def redelivery_summary(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Count removed, added and amended records per corrected file, with changed columns and billing impact."""
    return redeliveries.summarize_changes(redelivery_diff(spark, extract_folder))


def rule_hits(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Compute the hit rate of every data quality rule per vendor and month."""
    return vendors.rule_hits(Extract(spark, extract_folder).trips())


def fare_component_gaps(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Report mismatches between totals and itemised charges per vendor and month."""
    return vendors.fare_component_gaps(Extract(spark, extract_folder).trips())


def vendor_feed_gaps(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find gaps of more than two hours in each vendor's feed, which suggest an outage or an incomplete file."""
    return vendors.feed_gaps(Extract(spark, extract_folder).trips())


def daily_volume_alerts(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find dates whose trip count deviates sharply from the same weekday in the surrounding weeks."""
    return distributions.daily_volume_alerts(Extract(spark, extract_folder).trips())


def monthly_drift(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Measure month-over-month distribution drift in trip amounts, distances and durations."""
    return distributions.monthly_drift(Extract(spark, extract_folder).trips())


def anomaly_limit_sweep(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Report what alternative duration and distance thresholds would flag, to support threshold tuning."""
    return distributions.anomaly_limit_sweep(Extract(spark, extract_folder).trips())


def route_fare_outliers(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Find trips charged more than twice their route's median fare."""
    return distributions.route_fare_outliers(Extract(spark, extract_folder).trips())


def match_reversals(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Match negative totals to the charges they reverse. Those charges are still counted as revenue."""
    return reversals.match_reversals(Extract(spark, extract_folder).trips())


def net_revenue(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Compute each vendor's monthly revenue net of reversed and duplicate charges."""
    return reversals.net_revenue(Extract(spark, extract_folder).priced_trips())


def link_resent_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Cluster records that are likely the same trip, resent with up to a minute of clock drift."""
    return resent.resent_clusters(Extract(spark, extract_folder).trips())
