"""Maintain the payment lookup table, which defines the payment types that count as revenue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from meterlake.logs import log_rows
from meterlake.operators.combine import get_latest_per_key, upsert
from meterlake.operators.constraints import enforce_constraints, evaluate_constraints
from meterlake.schemas import PAYMENT_LOOKUP, TableSpec
from meterlake.sources.lake import Lake

# Validation result for each batch of the most recently submitted edits.
EDIT_REPORT = TableSpec(
    "bronze",
    "lookup_edit_report",
    {
        "batch_id": "bigint",
        "offered_rows": "bigint",
        "null_rows": "bigint",
        "repeated_keys": "bigint",
        "accepted": "boolean",
    },
)


def upsert_codes(lake: Lake, codes: DataFrame) -> None:
    """Insert new codes and update existing ones. A null or a duplicate code fails the entire write."""
    enforce_constraints(codes, PAYMENT_LOOKUP)
    _write_codes(lake, codes)


def apply_edits(lake: Lake, edits: DataFrame) -> DataFrame:
    """Upsert batches of edits in ``batch_id`` order and return the stored ``EDIT_REPORT``.

    A batch that violates a constraint is skipped entirely. Validation does not depend on earlier batches, so all
    batches are validated together and the latest accepted edit for each code is stored in a single write.
    """
    lake.table(EDIT_REPORT).overwrite(
        evaluate_constraints(edits, PAYMENT_LOOKUP, by=["batch_id"])
    )
    report = lake.table(EDIT_REPORT).read()
    log_rows(
        "rejected lookup batch",
        report.filter("NOT accepted").orderBy("batch_id"),
        logging.WARNING,
    )
    accepted_edits = edits.join(report.filter("accepted"), "batch_id", "left_semi")
    _write_codes(
        lake, get_latest_per_key(accepted_edits, PAYMENT_LOOKUP.key, "batch_id")
    )
    return report


def _write_codes(lake: Lake, codes: DataFrame) -> None:
    lake.payment_lookup.overwrite(
        upsert(lake.payment_lookup.read(), codes, PAYMENT_LOOKUP.key)
    )
