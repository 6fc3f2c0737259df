"""Streams that append incoming trips to the bronze, silver and keyed trips tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.jobs import bronze, compaction, silver
from meterlake.operators.combine import possible_matches, union_all
from meterlake.operators.labels import label_trips, to_silver
from meterlake.operators.numbering import expand_copies, number_duplicates
from meterlake.operators.star import trip_surrogate_key
from meterlake.schemas import TRIP_NATURAL_KEY, PICKUP_MONTH, TRIP_COLUMNS, TableSpec
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize_with_metrics
from meterlake.sources.tables import BatchLog
from meterlake.streaming.feed import FileStreamSource

KEYED_TRIPS = TableSpec(
    "gold",
    "keyed_trips",
    {
        **{name: TRIP_COLUMNS[name] for name in TRIP_NATURAL_KEY},
        "dedup_seq": "bigint",
        "trip_sk": "string",
        "pickup_date": "date",
        PICKUP_MONTH: "string",
        "batch_id": "bigint",
    },
    month_column=PICKUP_MONTH,
)


def start_bronze(lake: Lake, feed: FileStreamSource) -> list[StreamingQuery]:
    """Append all rows from new files to bronze, with lineage columns."""
    return [feed.append_to(lake.bronze, bronze.with_lineage(feed.records()))]


def start_silver(lake: Lake, feed: FileStreamSource) -> list[StreamingQuery]:
    """Label incoming trips using a snapshot of the payment lookup, and append them to silver.

    Each micro-batch reports its total, valid and anomalous row counts as the observed metric ``quality``.
    """
    trips = to_silver(feed.records(), silver.payment_lookup(lake).copy()).observe(
        "quality", *silver.quality_count_columns()
    )
    return [
        feed.append_compactable(
            lake.silver,
            silver.with_processed_at(trips),
            compaction.get_pending_compaction(lake),
        )
    ]


def start_trip_keys(lake: Lake, feed: FileStreamSource) -> list[StreamingQuery]:
    """Assign the same surrogate keys as a batch build, even when duplicates arrive in different micro-batches.

    A duplicate can arrive arbitrarily late, so per-key streaming state could never be evicted. The output table
    serves as the state instead. Each micro-batch reads only the dates it has trips for, and shuffles only the
    existing trips that share a natural key with one of its own.
    """
    table = lake.table(KEYED_TRIPS)
    trips = label_trips(feed.records()).select(
        *TRIP_NATURAL_KEY, "pickup_date", PICKUP_MONTH
    )
    return [feed.maintain(table, trips, partial(_append_keyed_trips, table))]


def _append_keyed_trips(table: BatchLog, trips: DataFrame, batch_id: int) -> None:
    """Append a batch with surrogate keys, continuing each natural key's ``dedup_seq`` from earlier batches."""
    trips, metrics = materialize_with_metrics(
        trips, months=F.collect_set(PICKUP_MONTH), dates=F.collect_set("pickup_date")
    )
    if not metrics["months"]:
        return
    history_df = table.read(metrics["months"]).filter(
        F.col("pickup_date").isin(metrics["dates"])
    )
    existing_df = possible_matches(
        history_df.filter(F.col("batch_id") < batch_id), trips, TRIP_NATURAL_KEY
    )
    # `taken` is the sequence number already assigned to a trip, or 0 for trips in this batch.
    combined_df = union_all(
        [
            trips.selectExpr("*", "0L AS taken"),
            existing_df.selectExpr(*trips.columns, "dedup_seq AS taken"),
        ]
    )
    numbered_df = number_duplicates(
        combined_df, TRIP_NATURAL_KEY, "dedup_seq", _assign_next_dedup_seq
    ).filter("taken = 0")
    table.append(numbered_df.withColumn("trip_sk", trip_surrogate_key()), batch_id)


def _assign_next_dedup_seq(trips: DataFrame) -> DataFrame:
    """Return the new trips (``taken = 0``) with the next available ``dedup_seq`` values for their natural key."""
    # Aggregate new and existing trips by key instead of joining them, so that duplicates combine before the shuffle.
    key_counts_df = (
        trips.groupBy(*trips.drop("taken").columns)
        .agg(
            F.count_if(F.col("taken") == 0).alias("copies"),
            F.max("taken").alias("taken"),
        )
        .filter(F.col("copies") > 0)
    )
    expanded_df = expand_copies(key_counts_df, "dedup_seq")
    return expanded_df.withColumns(
        {"dedup_seq": F.col("taken") + F.col("dedup_seq"), "taken": F.lit(0)}
    )
