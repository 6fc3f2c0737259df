"""Staging for in-place rewrites of month partitions, so that an interrupted rewrite can be recovered."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from meterlake.months import create_month_spine, collect_months
from meterlake.schemas import TableSpec
from meterlake.sources.lake import Lake

# Receives the staged rows, their months, and an idempotency token that is stable across retries of a change.
ApplyFn = Callable[[DataFrame, list[str], str], None]


class PendingChange:
    """A two-phase change. ``prepare`` modifies no live table, and ``finish`` can be retried until it succeeds.

    Other writers to the live tables must call ``finish`` first, so an interrupted change cannot undo their writes.
    """

    def __init__(self, lake: Lake, name: str, spec: TableSpec, apply_fn: ApplyFn):
        self._lake = lake
        self._name = name
        self._apply = apply_fn
        self._rows = replace(spec, name=f"{name}_rows")
        self._months = TableSpec(spec.layer, f"{name}_months", {"month": "string"})

    def prepare(self, df: DataFrame, months: Iterable[str]) -> None:
        """Stage the rows, then commit the change by writing the manifest of their months."""
        months = list(months)
        self._lake.table(self._rows).replace_months(df, months)
        self._list(months)

    def finish(self) -> list[str]:
        """Apply the pending change, if any, and return the affected months."""
        if (
            not self._lake.holds(self._months)
            or not (manifest := self._lake.table(self._months)).row_count()
        ):
            return []
        months = collect_months(manifest.read(), "month")
        staging_table = self._lake.table(self._rows)
        self._apply(
            staging_table.read(months), months, f"{self._name}-{manifest.version()}"
        )
        self._list([])
        staging_table.clear_months(staging_table.months())
        return months

    def _list(self, months: list[str]) -> None:
        self._lake.table(self._months).overwrite(
            create_month_spine(self._lake.spark, months, "month")
        )
