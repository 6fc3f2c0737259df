"""Data quality checks. Each returns the violating rows or values, so an empty result means the check passes.

The functions return the violations in a single DataFrame. The ``Check`` classes declare the same expectations on
named tables, so that ``evaluate_checks`` can count the failures of a whole suite in one query.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from meterlake.functions.columns import any_null, any_of, explode_rows
from meterlake.functions.hashing import fingerprint
from meterlake.operators.combine import possible_matches, union_all

Tables = Mapping[str, DataFrame]


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicated value combinations with their ``occurrences``, ignoring those that contain a null."""
    return _count_occurrences(df, columns).filter(F.col("occurrences") > 1)


def count_excess_duplicates(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return a column's non-null count minus its distinct count per group, as ``surplus``. Omit groups with none.

    For a wide column with few duplicates, this shuffles far less data than a plain distinct count.
    """
    candidates = _find_duplicate_candidates(
        df.select(*by, column).filter(F.isnotnull(column))
    )
    return (
        candidates.groupBy(*by)
        .agg((F.count("*") - F.count_distinct(column)).alias("surplus"))
        .filter("surplus > 0")
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column's name in ``column_name``."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return (
        df.filter(any_null(columns))
        .select(F.explode(null_columns).alias("column_name"), "*")
        .filter(F.isnotnull("column_name"))
    )


def find_values_below(
    df: DataFrame, columns: Sequence[str], minimum: float, keep: Sequence[str]
) -> DataFrame:
    """Return each value strictly below ``minimum``, as ``column_name`` and ``bad_value``. Nulls pass."""
    return (
        df.filter(any_of(F.col(name) < minimum for name in columns))
        .unpivot(list(keep), list(columns), "column_name", "bad_value")
        .filter(F.col("bad_value") < minimum)
        .select("column_name", "bad_value", *keep)
    )


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Iterable], keep: Sequence[str]
) -> DataFrame:
    """Return each value not in its column's ``accepted`` values, as ``column_name`` and a string ``bad_value``.

    Nulls pass, and strings must match exactly.
    """
    is_unaccepted = {
        name: ~F.col(name).isin(*values) for name, values in accepted.items()
    }
    row_specs = [
        {
            "column_name": F.lit(name),
            "bad_value": F.when(condition, F.col(name).cast("string")),
        }
        for name, condition in is_unaccepted.items()
    ]
    return (
        df.filter(any_of(is_unaccepted.values()))
        .select(explode_rows(*row_specs), *keep)
        .filter(F.isnotnull("bad_value"))
    )


def find_orphans(df: DataFrame, parent: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows whose non-null key is missing from ``parent``. Aggregate trips by the key first to avoid skew."""
    return df.filter(~any_null(columns)).join(parent, list(columns), "left_anti")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a declarative check on one column of a table."""

    name: ClassVar[str]
    table: str
    column: str

    @property
    def label(self) -> str:
        """Such as ``fct_trips.vendor_id.not_null``."""
        return f"{self.table}.{self.column}.{self.name}"

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows or values that fail the check."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that is evaluated on each row independently."""

    @abstractmethod
    def row_fails(self) -> Column:
        """Return a predicate that is true for failing rows. A null result counts as passing."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.row_fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def row_fails(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class MinValue(RowCheck):
    """Check that no value is below ``minimum`` in the rows matching the SQL predicate ``scope``."""

    name = "accepted_range"
    minimum: float
    scope: str = "true"

    def row_fails(self) -> Column:
        return F.expr(self.scope) & (F.col(self.column) < self.minimum)


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Each duplicated value is one failure, however often it occurs.

    Strings are compared by 64-bit hash first, so only those with a duplicate hash are shuffled in full.
    """

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        df = tables[self.table].select(self.column).dropna()
        if isinstance(df.schema[0].dataType, StringType):
            df = _find_duplicate_candidates(df)
        return find_duplicate_values(df, [self.column])


@dataclass(frozen=True)
class ForeignKey(Check):
    """Check that every non-null value exists in a column of the ``parent`` table. Each orphaned row is one failure."""

    name = "relationships"
    parent: str
    parent_column: str

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].select(
            F.col(self.parent_column).alias(self.column)
        )
        return find_orphans(
            _count_occurrences(tables[self.table], [self.column]),
            parent_keys,
            [self.column],
        )


def evaluate_checks(checks: Iterable[Check], tables: Tables) -> DataFrame:
    """Evaluate the checks in one query, returning one row per check with its ``failures`` count and ``passed`` flag.

    Row-level checks share one scan per table, which uses predicate pushdown to skip row groups that cannot
    contain a failure. A table's integer foreign key checks share a second scan.
    """
    suite = list(dict.fromkeys(checks))
    if not suite:
        raise ValueError("a suite needs at least one check")
    # Seed each check with a zero-failure row so that passing checks also appear in the result.
    results = [
        tables[suite[0].table]
        .sparkSession.range(0, len(suite), 1, 1)
        .selectExpr("id AS number", "0 AS failures")
    ]

    row_checks: dict[str, dict[int, Column]] = defaultdict(dict)
    foreign_keys: dict[tuple, dict[int, ForeignKey]] = defaultdict(dict)
    for check_id, check in enumerate(suite):
        if isinstance(check, RowCheck):
            row_checks[check.table][check_id] = check.row_fails()
        elif isinstance(check, ForeignKey):
            dtype = tables[check.table].schema[check.column].dataType
            foreign_keys[check.table, isinstance(dtype, IntegralType) or dtype][
                check_id
            ] = check
        else:
            results.append(
                check.violations(tables).selectExpr(
                    f"{check_id} AS number", "1 AS failures"
                )
            )
    results += [
        _count_orphans(tables[table], fk_checks, tables)
        for (table, _), fk_checks in foreign_keys.items()
    ]
    for table, conditions in row_checks.items():
        outcomes = [
            {"number": F.lit(check_id), "failures": fails.cast("int")}
            for check_id, fails in conditions.items()
        ]
        results.append(
            tables[table]
            .filter(any_of(conditions.values()))
            .select(explode_rows(*outcomes))
        )

    check_id = F.col("number")
    return (
        union_all(results)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
        .select(
            F.lit([check.table for check in suite])[check_id].alias("table_name"),
            F.lit([check.column for check in suite])[check_id].alias("column_name"),
            F.lit([check.name for check in suite])[check_id].alias("check_name"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def _count_orphans(
    df: DataFrame, checks: Mapping[int, ForeignKey], tables: Tables
) -> DataFrame:
    """Count the orphaned rows per missing key value, for several foreign keys of compatible types at once."""
    # Pre-aggregate by key combination so that only distinct combinations are exploded for each check.
    grouped = df.groupBy(*dict.fromkeys(check.column for check in checks.values()))
    row_specs = (
        {"number": F.lit(check_id), "value": F.col(check.column)}
        for check_id, check in checks.items()
    )
    child_keys = grouped.agg(F.count("*").alias("_rows")).select(
        explode_rows(*row_specs), "_rows"
    )
    parent_keys = union_all(
        tables[check.parent].select(
            F.lit(check_id).alias("number"), F.col(check.parent_column).alias("value")
        )
        for check_id, check in checks.items()
    )
    key_counts = child_keys.groupBy(*parent_keys.columns).agg(
        F.sum("_rows").alias("failures")
    )
    return find_orphans(key_counts, parent_keys, parent_keys.columns).select(
        "number", "failures"
    )


def _find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return all duplicate rows, plus a few false positives. Only 64-bit hashes are shuffled to find them."""
    hashed = df.withColumn("_hash", fingerprint(df.columns))
    duplicate_hashes = find_duplicate_values(hashed, ["_hash"])
    # Unlike isEmpty, count scans all partitions at once, which suits the usual case of no duplicates.
    return (
        possible_matches(hashed, duplicate_hashes, ["_hash"]).drop("_hash")
        if duplicate_hashes.count()
        else df.limit(0)
    )


def _count_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.filter(~any_null(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
