"""Dry runs for bootstrapping a lake, editing its payment lookup and enforcing write constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import format_month
from meterlake.jobs import bootstrap, lookup, restate, silver
from meterlake.operators.combine import union_all
from meterlake.operators.labels import in_file_month, with_labels, with_revenue
from meterlake.plans.rehearsal import Sandbox
from meterlake.schemas import FILE_MONTH, PICKUP, PICKUP_MONTH


def bootstrap_layers(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Initialize a lake with an existing payment lookup twice to show idempotency, and return the seeded lookup."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    bootstrap.initialize_lake(sandbox.lake)
    bootstrap.initialize_lake(sandbox.lake)
    return sandbox.lake.payment_lookup.read()


def upsert_payment_lookup(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Upsert the proposed edit batches, skipping any that violate a constraint, and return the lookup."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    lookup.apply_edits(sandbox.lake, sandbox.extract.payment_code_edits())
    return sandbox.lake.payment_lookup.read()


def restate_revenue(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Return the impact of the proposed payment lookup edits on each vendor's monthly revenue."""
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_all_layers()
    lookup.apply_edits(sandbox.lake, sandbox.extract.payment_code_edits())
    return restate.run(sandbox.lake)


def enforce_write_constraints(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Try to write each file to silver with and without the month filter, and each edit batch to the lookup.

    Returns the validation result of every attempt. Accepted batches are written; rejected ones have no effect.
    """
    sandbox = Sandbox(spark, extract_folder)
    sandbox.fill_lookup()
    labelled = with_revenue(
        with_labels(sandbox.extract.records()), sandbox.extract.payment_codes()
    )
    all_trips = labelled.withColumn(PICKUP_MONTH, format_month(PICKUP))
    filtered_results = silver.validate_and_load(
        sandbox.lake, all_trips.filter(in_file_month()), sandbox.raw_months
    )
    unfiltered_results = silver.validate_and_load(
        sandbox.lake, all_trips, sandbox.raw_months
    )
    edit_results = lookup.apply_edits(
        sandbox.lake, sandbox.extract.payment_code_edits()
    )
    return union_all(
        [
            _format_write_attempt(
                "silver_filtered", filtered_results, batch=FILE_MONTH
            ),
            _format_write_attempt(
                "silver_unfiltered", unfiltered_results, batch=FILE_MONTH
            ),
            _format_write_attempt("lookup", edit_results, batch="batch_id"),
        ]
    )


def _format_write_attempt(name: str, results: DataFrame, batch: str) -> DataFrame:
    metric_cols = "offered_rows", "null_rows", "repeated_keys", "accepted"
    return results.select(
        F.lit(name).alias("attempt"),
        F.col(batch).cast("string").alias("batch"),
        *metric_cols,
    )
