"""Bronze layer: all rows from the landed files, conformed to the declared schema and with lineage columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DataError, RejectedFileError
from meterlake.logs import log
from meterlake.months import validate_months, collect_months
from meterlake.operators.combine import union_all, with_total_row
from meterlake.operators.conform import (
    conform_to_schema,
    find_missing_columns,
    count_uncastable_values,
    retyped_columns,
)
from meterlake.schemas import BRONZE_TRIPS, FILE_MONTH, TableSpec
from meterlake.sources import files
from meterlake.sources.lake import Lake
from meterlake.sources.landing import LandingZone, file_name

# Latest load of each month. An empty file marks its month as withdrawn, whereas a retired month keeps its row count.
LOADED_FILES = TableSpec(
    "bronze",
    "loaded_files",
    {FILE_MONTH: "string", "row_count": "bigint", "edition": "int"},
)
# Backup of each month as it was before its latest delivery.
REPLACED_VERSIONS = replace(BRONZE_TRIPS, name="replaced_editions")
DELIVERIES_FOLDER = "_deliveries"


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load for each month.

    A file is rejected if it has uncastable values or is missing required columns. ``refused`` counts the uncastable
    values by month and column, and ``lacking`` lists the missing columns by month.
    """

    added: list[str]
    replaced: list[str]
    skipped: list[str]
    refused: dict[str, dict[str, int]]
    lacking: dict[str, list[str]] = field(default_factory=dict)

    def refusals(self, landing: LandingZone) -> list[str]:
        """Return an error message for each rejected file."""
        return [
            *(
                f"{landing.path(month)} lacks {', '.join(columns)}"
                for month, columns in self.lacking.items()
            ),
            *(
                f"{landing.path(month)} has values that do not fit: {counts}"
                for month, counts in self.refused.items()
            ),
        ]

    def raise_if_refused(self, landing: LandingZone) -> None:
        """Raise ``RejectedFileError`` if any file was rejected."""
        if messages := self.refusals(landing):
            raise RejectedFileError("; ".join(messages), self.lacking)


def load(
    lake: Lake,
    landing: LandingZone,
    months: Iterable[str] | None = None,
    force: bool = False,
    strict: bool = False,
) -> LoadReport:
    """Load the completed files for ``months`` (default: all landed months) without a shuffle.

    Previously loaded months are skipped, or overwritten with ``force``. Requesting a month that has no completed
    file is an error. A file with missing required columns or uncastable values is rejected and its month is left
    unchanged. The other files still load, unless ``strict`` is set, which raises before anything is written.
    """
    landed = landing.months() if months is None else landing.require(months)
    existing = set(list_loaded_months(lake))
    candidates = [month for month in landed if force or month not in existing]

    layouts = landing.layouts(candidates)
    missing_cols = {
        month: cols
        for group, df in layouts.items()
        if (cols := find_missing_columns(df))
        for month in group
    }
    cast_failures = _count_cast_failures(
        df for df in layouts.values() if not find_missing_columns(df)
    )
    accepted = [
        month
        for month in candidates
        if month not in cast_failures and month not in missing_cols
    ]
    report = LoadReport(
        added=[month for month in accepted if month not in existing],
        replaced=[month for month in accepted if month in existing],
        skipped=[month for month in landed if month not in candidates],
        refused=cast_failures,
        lacking=missing_cols,
    )
    if strict:
        report.raise_if_refused(landing)

    if accepted:
        source_dfs = (
            layouts.values()
            if accepted == candidates
            else landing.read_by_layout(accepted)
        )
        records = union_all(
            conform_to_schema(df, [FILE_MONTH], landing.source_zone)
            for df in source_dfs
        )
        stamps = {
            month: "file-{}-{}".format(
                *files.get_mtime_and_size(lake.spark, landing.path(month))
            )
            for month in accepted
        }
        _back_up_replaced_months(lake, stamps)
        _replace(lake, with_lineage(records), accepted, may_stray=False)
    log.info(
        "bronze: added %s, replaced %s, skipped %s",
        report.added,
        report.replaced,
        report.skipped,
    )
    for message in report.refusals(landing):
        log.warning("bronze: refused, because %s", message)
    return report


def overwrite_months(
    lake: Lake,
    records: DataFrame,
    months: Iterable[str],
    editions: Mapping[str, int] | None = None,
) -> None:
    """Overwrite bronze months with conformed records. ``editions`` optionally maps months to version numbers."""
    months, editions = validate_months(months), editions or {}
    _back_up_replaced_months(
        lake,
        {month: f"edition-{editions.get(month, uuid.uuid4().hex)}" for month in months},
    )
    _replace(lake, with_lineage(records), months, editions=editions)


def restore_previous_versions(lake: Lake, months: Iterable[str]) -> list[str]:
    """Restore ``months`` to their state before the latest delivery, even if empty. Return those that had rows.

    The backups are left in place, so a repeated restore does not roll back any further.
    """
    months = validate_months(months)
    if never_loaded := [
        month for month in months if not _list_delivery_stamps(lake, month)
    ]:
        raise DataError(
            f"no load of {', '.join(never_loaded)} is on record, so there is none to undo"
        )
    backup_table = lake.table(REPLACED_VERSIONS)
    _replace(lake, backup_table.read(months), months)
    return sorted(set(months) & set(backup_table.months()))


def list_loaded_months(lake: Lake) -> list[str]:
    """List the months that have rows in bronze or were withdrawn by an empty file."""
    withdrawn = []
    if lake.holds(LOADED_FILES):
        withdrawn = collect_months(
            lake.table(LOADED_FILES).read().filter("row_count = 0"), FILE_MONTH
        )
    return sorted({*lake.bronze.months(), *withdrawn})


def with_lineage(records: DataFrame) -> DataFrame:
    """Add the source file name and the ingestion timestamp to each record."""
    return records.withColumns(
        {"source_file": file_name(FILE_MONTH), "ingested_at": F.current_timestamp()}
    )


def count_rows_by_month(lake: Lake, months: Iterable[str] | None = None) -> DataFrame:
    """Return the row count per month, followed by an ``all`` total row. Reads only Parquet footers."""
    return with_total_row(
        lake.bronze.read(months)
        .groupBy(FILE_MONTH)
        .agg(F.count("*").alias("row_count")),
        FILE_MONTH,
    )


def compute_file_totals(lake: Lake) -> DataFrame:
    """Return the row count and total billed amount for each source file in bronze."""
    return (
        lake.bronze.read()
        .groupBy("source_file", FILE_MONTH)
        .agg(
            F.count("*").alias("row_count"), F.sum("total_amount").alias("billed_total")
        )
    )


def _replace(
    lake: Lake,
    df: DataFrame,
    months: list[str],
    may_stray: bool = True,
    editions: Mapping[str, int] | None = None,
) -> None:
    load_stats = lake.bronze.replace_and_count(
        df, months, {"row_count": "true"}, may_stray
    )
    editions = editions or {}
    lake.table(LOADED_FILES).record_months(
        [row | {"edition": editions.get(row[FILE_MONTH])} for row in load_stats]
    )


def _back_up_replaced_months(lake: Lake, stamps: Mapping[str, str]) -> None:
    """Back up the months that a new delivery is about to overwrite, then record the delivery stamps.

    Reloading the same delivery, on a retry or the next scheduled run, therefore does not overwrite the backup.
    """
    history = {month: _list_delivery_stamps(lake, month) for month in stamps}
    changed = [
        month
        for month, names in history.items()
        if not names or names[-1].partition("_")[2] != stamps[month]
    ]
    if changed and (
        lake.holds(REPLACED_VERSIONS) or set(changed) & set(lake.bronze.months())
    ):
        lake.table(REPLACED_VERSIONS).replace_months(lake.bronze.read(changed), changed)
    for month in changed:
        files.touch(
            lake.spark,
            f"{lake.root}/{DELIVERIES_FOLDER}/{month}/{len(history[month]):06d}_{stamps[month]}",
        )


def _list_delivery_stamps(lake: Lake, month: str) -> list[str]:
    return files.glob_names(
        lake.spark, f"{lake.root}/{DELIVERIES_FOLDER}/{month}/[0-9]*"
    )


def _count_cast_failures(source_dfs: Iterable[DataFrame]) -> dict[str, dict[str, int]]:
    """Count uncastable values by month and column. Reads only retyped columns, so current-schema files are skipped."""
    failures = {}
    for df in filter(retyped_columns, source_dfs):
        for row in count_uncastable_values(df, by=[FILE_MONTH]).collect():
            counts = row.asDict()
            month = counts.pop(FILE_MONTH)
            if any(counts.values()):
                failures[month] = {
                    column: count for column, count in counts.items() if count
                }
    return failures
