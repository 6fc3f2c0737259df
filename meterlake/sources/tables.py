"""Catalog tables backed by plain Parquet, and their write strategies.

All table types assume a single writer. A table's state can be fully recovered from its directory, so a lake
works with either a persistent metastore or an in-memory catalog.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import WriterConflictError
from meterlake.months import validate_months
from meterlake.operators.constraints import enforce_constraints
from meterlake.schemas import TableSpec, to_ddl
from meterlake.sources import files
from meterlake.sources.scratch import materialize

# A row group is the smallest unit a task can read, and what a writer buffers per open file. At Parquet's default
# 128 MB, one row group holds a whole month of trips, which would limit every stage on that month to a single task.
ROW_GROUP_OPTION = "parquet.block.row.count.limit"
ROW_GROUP_ROWS = 200_000
# Snappy only removes repeated sequences, so it cannot compress the hex trip keys that make up most of the fact table.
COMPRESSION = "zstd"


class Table(ABC):
    """Base class for a catalog table with a declared schema."""

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str, location: str):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location

    @abstractmethod
    def attach(self) -> None:
        """Register the table in the catalog if it is missing, and sync its metadata with its directory."""

    def read(self) -> DataFrame:
        """Read the table with its columns in declared order."""
        return self.spark.table(self.name).selectExpr(*self.spec.columns)

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from ``rows`` and cast them to their types. A missing column is an error."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
        )


class MonthlyTable(Table):
    """A large table that is partitioned by month and written with dynamic partition overwrite.

    New files are staged in a hidden directory and committed once the whole write succeeds. A failure before the
    commit leaves the existing data intact, and a failure during the commit is repaired by retrying the write.
    """

    SINK_LOG = "_spark_metadata"
    STREAM_MARKER = "_fed_by_stream"

    def attach(self) -> None:
        files.create_folder(self.spark, self.location)
        # Set the overwrite mode as a table option because insertInto ignores it as a write option.
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.columns)})
            USING parquet OPTIONS (
                partitionOverwriteMode 'dynamic', compression '{COMPRESSION}', '{ROW_GROUP_OPTION}' '{ROW_GROUP_ROWS}'
            )
            PARTITIONED BY ({", ".join(self._partition_columns())})
            LOCATION {sql_string_literal(self.location)}
            """)
        if self.months():
            self.refresh()

    def refresh(self) -> None:
        """Refresh the table metadata to pick up files written by a stream or another application."""
        if files.exists(self.spark, f"{self.location}/{self.SINK_LOG}"):
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.catalog.recoverPartitions(self.name)

    def is_fed_by_stream(self) -> bool:
        """Return whether a stream appends to the table, through Spark's file sink or ``append_once``."""
        return bool(
            files.count_glob_matches(
                self.spark, f"{self.location}/{{{self.SINK_LOG},{self.STREAM_MARKER}}}"
            )
        )

    def file_figures(self, month: str) -> tuple[int, int]:
        """Return the data file count and total size in bytes of an existing month partition."""
        path = f"{self.location}/{self.spec.month_column}={month}"
        return files.count_glob_matches(
            self.spark, f"{path}/*.parquet"
        ), files.get_content_size(self.spark, path)

    def months(self) -> list[str]:
        """Return the sorted months that have data, based on the partition directory listing."""
        partition_dirs = files.glob_names(
            self.spark, f"{self.location}/{self.spec.month_column}=*"
        )
        return [name.partition("=")[2] for name in partition_dirs]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the table, pruning partitions to ``months`` if given."""
        df = super().read()
        return df if months is None else self._within(df, months)

    def replace_months(
        self, rows: DataFrame, months: Iterable[str], may_stray: bool = True
    ) -> None:
        """Overwrite the given month partitions with ``rows``, clearing any for which there are no rows.

        Rows outside ``months`` are filtered out, so they can never overwrite another partition.
        Set ``may_stray`` to False to skip that filter when ``rows`` cannot contain other months. Constraint
        violations raise ``ConstraintError`` before anything is written.
        """
        self._refuse_if_fed_by_stream()
        rows = self.typed(rows)
        enforce_constraints(rows, self.spec)
        self._replace(rows, validate_months(months), may_stray, {})

    def replace_and_count(
        self,
        rows: DataFrame,
        months: Iterable[str],
        conditions: Mapping[str, str],
        may_stray: bool = True,
    ) -> list[dict]:
        """Like ``replace_months``, but also return per-month counts of the rows matching each SQL condition.

        A single month is counted during the write. For multiple months, that would test every row against every
        month, so they are counted afterwards by reading only the columns that the conditions reference.

        Intended for rows whose month comes from their source file, so the not-null scan on that column is skipped.
        """
        self._refuse_if_fed_by_stream()
        rows = self.typed(rows)
        target_months = validate_months(months)
        column = self.spec.month_column
        enforce_constraints(
            rows,
            replace(
                self.spec,
                required=tuple(name for name in self.spec.required if name != column),
            ),
        )
        count_exprs = {
            name: F.expr(f"count_if({condition})")
            for name, condition in conditions.items()
        }
        metrics = self._replace(
            rows,
            target_months,
            may_stray,
            count_exprs if len(target_months) == 1 else {},
        )
        counts = dict.fromkeys(target_months, metrics)
        if count_exprs and len(target_months) > 1:
            counts_df = (
                self.read(target_months)
                .groupBy(column)
                .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
            )
            counts = dict.fromkeys(target_months, dict.fromkeys(count_exprs, 0)) | {
                row[column]: row for row in counts_df.collect()
            }
        return [
            {column: month, **{name: counts[month][name] for name in count_exprs}}
            for month in target_months
        ]

    def rewrite_months(self, rows: DataFrame, months: Iterable[str]) -> None:
        """Rewrite the existing rows of ``months`` into new files. Also allowed if a stream uses ``append_once``."""
        self.refuse_if_logged()
        self._replace(self.typed(rows), validate_months(months), False, {})

    def refuse_if_logged(self) -> None:
        """Raise if the table has a file sink metadata log, which readers rely on to list its files."""
        if files.exists(self.spark, f"{self.location}/{self.SINK_LOG}"):
            raise WriterConflictError(
                f"the files of {self.name} are listed in a stream's log and cannot be rewritten"
            )

    def append_once(self, rows: DataFrame, token: str) -> bool:
        """Append ``rows`` idempotently. Return False, without evaluating them, if ``token`` was already written.

        Files are fully staged and then renamed into place, so a retry after a failure only moves the remaining ones.
        """
        staging_dir = f"{self.location}/_appends/{token}"
        if is_new := not files.exists(self.spark, f"{staging_dir}/_staged"):
            writer = self.typed(rows).write.option("partitionOverwriteMode", "static")
            writer = writer.option("compression", COMPRESSION).option(
                ROW_GROUP_OPTION, ROW_GROUP_ROWS
            )
            writer.partitionBy(self.spec.month_column).parquet(
                staging_dir, mode="overwrite"
            )
            files.touch(self.spark, f"{staging_dir}/_staged")
        for path in files.glob_paths(self.spark, f"{staging_dir}/*=*/*.parquet"):
            files.move(
                self.spark, path, "/".join([self.location, *path.split("/")[-2:]])
            )
        self.refresh()
        return is_new

    def recreate(self, rows: DataFrame, months: Iterable[str]) -> None:
        """Drop and recreate the table from its spec, replacing all data with ``rows``, which cover ``months``."""
        self._refuse_if_fed_by_stream()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.attach()
        self.replace_months(rows, {*months, *self.months()})

    def clear_months(self, months: Iterable[str]) -> None:
        """Truncate and drop the given month partitions."""
        nulls = ", ".join("NULL" for _ in self._data_columns())
        for month in validate_months(months):
            partition = f"PARTITION ({self.spec.month_column} = '{month}')"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition} SELECT {nulls} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")

    def _replace(
        self,
        rows: DataFrame,
        months: list[str],
        may_stray: bool,
        aggregates: Mapping[str, Column],
    ) -> dict:
        if not months:
            return {}
        rows = self._within(rows, months) if may_stray else rows
        if not (existing_months := set(months) & set(self.months())):
            return self._overwrite(rows, **aggregates)
        # Dynamic overwrite skips partitions that receive no rows, so clear those stale partitions afterwards.
        metrics = self._overwrite(
            rows, months=F.collect_set(self.spec.month_column), **aggregates
        )
        self.clear_months(existing_months - set(metrics["months"]))
        return metrics

    def _refuse_if_fed_by_stream(self) -> None:
        if self.is_fed_by_stream():
            raise WriterConflictError(
                f"{self.name} is fed by a stream, so a batch job may not replace its months"
            )

    def _within(self, rows: DataFrame, months: Iterable[str]) -> DataFrame:
        return rows.filter(F.col(self.spec.month_column).isin(validate_months(months)))

    def _overwrite(self, rows: DataFrame, **aggregates: Column) -> dict:
        """Overwrite the partitions present in ``rows`` and return any aggregates observed during the write."""
        observation = Observation()
        if aggregates:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        # insertInto resolves columns by position, and the catalog puts partition columns last.
        rows.selectExpr(
            *self._data_columns(), *self._partition_columns()
        ).write.insertInto(self.name, overwrite=True)
        return observation.get if aggregates else {}

    def _partition_columns(self) -> list[str]:
        return [self.spec.month_column]

    def _data_columns(self) -> list[str]:
        return [
            name for name in self.spec.columns if name not in self._partition_columns()
        ]


class BatchLog(MonthlyTable):
    """A monthly table that a stream both appends to and reads. Its spec has a ``batch_id`` column.

    Each micro-batch has its own partitions, so a replay after a failure overwrites its rows without duplicating them.
    """

    def append(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Write one micro-batch and return the months that it contains."""
        rows = self.typed(rows.withColumn("batch_id", F.lit(batch_id)))
        months = self._overwrite(rows, months=F.collect_set(self.spec.month_column))[
            "months"
        ]
        # A stream writes through its own session, so this session's cached file listing is stale.
        self.spark.catalog.refreshTable(self.name)
        return sorted(months)

    def _partition_columns(self) -> list[str]:
        return [self.spec.month_column, "batch_id"]


class SnapshotTable(Table):
    """A lookup, dimension or summary table that is overwritten atomically and in full.

    Each snapshot is written to a separate directory and marked complete before the table location is switched.
    Readers never see an empty or partial write, a failed write loses no data, and a snapshot may be derived from
    the previous one. Three directories are rotated, so an active reader survives two overwrites.
    """

    SLOTS = 3
    MARKER = "_VERSION_"
    COUNT_MARKER = "_ROWS_"

    def attach(self) -> None:
        version = self.version()
        files.create_folder(self.spark, self._slot(version))
        if self.spark.catalog.tableExists(self.name):
            self._point_at(version)
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.columns)}) "
                f"USING parquet LOCATION {sql_string_literal(self._slot(version))}"
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, or raise ``ConstraintError`` and leave it unchanged."""
        rows = self.typed(rows)
        enforce_constraints(rows, self.spec)
        version = self.version() + 1
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._slot(version), mode="overwrite"
        )
        files.touch(
            self.spark,
            f"{self._slot(version)}/{self.COUNT_MARKER}{observation.get['rows']}",
        )
        files.touch(self.spark, f"{self._slot(version)}/{self.MARKER}{version}")
        self._point_at(version)

    def record_months(self, records: list[dict]) -> None:
        """Upsert ``records`` into a table that has one row per month, keyed by its first column."""
        if not records:
            return
        month_column = next(iter(self.spec.columns))
        schema = f"array<struct<{to_ddl(self.spec.columns)}>>"
        df = self.spark.tvf.inline(F.from_json(F.lit(json.dumps(records)), schema))
        if self.was_written():
            df = df.unionByName(
                self.read().filter(
                    ~F.col(month_column).isin([row[month_column] for row in records])
                )
            )
        self.overwrite(df.coalesce(1))

    def row_count(self) -> int:
        """Return the row count recorded at write time, falling back to counting the table."""
        for name in files.glob_names(
            self.spark, f"{self._slot(self.version())}/{self.COUNT_MARKER}*"
        ):
            return int(name.removeprefix(self.COUNT_MARKER))
        return self.read().count()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        markers = files.glob_names(self.spark, f"{self.location}/slot-*/{self.MARKER}*")
        return max((int(name.removeprefix(self.MARKER)) for name in markers), default=0)

    def was_written(self) -> bool:
        """Return whether a snapshot has ever been committed, even an empty one."""
        return self.version() > 0

    def copy(self) -> DataFrame:
        """Materialize the current snapshot to isolate the reader from later overwrites."""
        return materialize(self.read())

    def _point_at(self, version: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(self._slot(version))}"
        )

    def _slot(self, version: int) -> str:
        return f"{self.location}/slot-{version % self.SLOTS}"


def get_table_class(spec: TableSpec) -> type[Table]:
    """Return the ``Table`` subclass for ``spec``."""
    if not spec.month_column:
        return SnapshotTable
    return BatchLog if "batch_id" in spec.columns else MonthlyTable


def sql_string_literal(value: str) -> str:
    """Quote and escape a SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
