"""Initial setup of a lake."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.jobs import lookup
from meterlake.schemas import BRONZE_TRIPS, PAYMENT_LOOKUP, SILVER_TRIPS
from meterlake.sources.lake import LAYERS, Lake

# Payment codes from the publisher's data dictionary, and whether each counts as revenue.
STANDARD_PAYMENT_TYPES = (
    (1, "Credit card", True),
    (2, "Cash", True),
    (3, "No charge", False),
    (4, "Dispute", False),
    (5, "Unknown", False),
    (6, "Voided trip", False),
)


def initialize_lake(lake: Lake) -> None:
    """Create the layers and seed the payment lookup, without truncating tables or removing codes added later."""
    create_layers(lake)
    seed_rows = F.array(*(F.struct(*map(F.lit, row)) for row in STANDARD_PAYMENT_TYPES))
    lookup.upsert_codes(
        lake, lake.spark.tvf.inline(seed_rows).toDF(*PAYMENT_LOOKUP.columns)
    )


def create_layers(lake: Lake) -> None:
    """Create the three namespaces and the typed bronze and silver trip tables if they do not exist."""
    for layer in LAYERS:
        lake.namespace(layer)
    for spec in (BRONZE_TRIPS, SILVER_TRIPS):
        lake.table(spec)
