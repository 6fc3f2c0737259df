"""The landing zone for monthly source files."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import MissingFileError
from meterlake.months import MONTH_PATTERN, validate_months
from meterlake.operators.combine import union_all
from meterlake.operators.conform import DEFAULT_SOURCE_ZONE, conform_to_schema
from meterlake.schemas import FILE_MONTH
from meterlake.session import run_concurrently, enable_concurrent_writers
from meterlake.sources import files
from meterlake.sources.tables import ROW_GROUP_OPTION, ROW_GROUP_ROWS

FILE_PATH = "_metadata.file_path"
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"
PARTIAL_FILE_SUFFIX = ".part"
COMPLETE_FILE_GLOB = f"{FILE_PREFIX}[0-9][0-9][0-9][0-9]-[01][0-9]{FILE_SUFFIX}"


def file_name(month_column: str) -> Column:
    """Build the source file name for the month in ``month_column``."""
    return F.expr(f"concat('{FILE_PREFIX}', {month_column}, '{FILE_SUFFIX}')")


def with_file_month(df: DataFrame, path_column: str = FILE_PATH) -> DataFrame:
    """Add the month parsed from each row's source file path, which may differ from the trip's month."""
    month = F.expr(f"left(substring_index({path_column}, '/{FILE_PREFIX}', -1), 7)")
    return df.withColumn(FILE_MONTH, month)


@dataclass(frozen=True)
class LandingZone:
    """A directory of files named ``yellow_tripdata_YYYY-MM.parquet``.

    Each may also be a directory of Parquet part files. Files still being copied have a ``.part`` suffix and are
    ignored. Time-zone-aware timestamps are converted to local time in ``source_zone``.
    """

    spark: SparkSession
    folder: str
    source_zone: str = DEFAULT_SOURCE_ZONE

    def path(self, month: str) -> str:
        """Return the path of a month's complete file, whether or not it exists yet."""
        return f"{self.folder}/{FILE_PREFIX}{month}{FILE_SUFFIX}"

    def months(self) -> list[str]:
        """List the months that have a complete file."""
        file_names = files.glob_names(self.spark, f"{self.folder}/{COMPLETE_FILE_GLOB}")
        months = (
            name.removeprefix(FILE_PREFIX).removesuffix(FILE_SUFFIX)
            for name in file_names
        )
        return [month for month in months if re.fullmatch(MONTH_PATTERN, month)]

    def require(self, months: Iterable[str]) -> list[str]:
        """Return the months sorted, or raise ``MissingFileError`` if any of them has no complete file."""
        requested_months = validate_months(months)
        if missing := sorted(set(requested_months) - set(self.months())):
            raise MissingFileError(
                f"no finished file for {', '.join(missing)} in {self.folder}"
            )
        return requested_months

    def read_by_layout(self, months: Iterable[str]) -> list[DataFrame]:
        """Read each month's file with its own schema, returning one DataFrame per distinct schema."""
        return list(self.layouts(months).values())

    def layouts(self, months: Iterable[str]) -> dict[tuple[str, ...], DataFrame]:
        """Return one DataFrame per distinct file schema, keyed by the months that it covers."""
        requested_months = self.require(months)
        months_by_schema = defaultdict(list)
        schemas = run_concurrently(
            self.spark, *(partial(self._schema, month) for month in requested_months)
        )
        for month, schema in zip(requested_months, schemas):
            months_by_schema[schema].append(month)
        return {
            tuple(group): self._scan(group, schema)
            for schema, group in months_by_schema.items()
        }

    def records(self, months: Iterable[str]) -> DataFrame:
        """Read one or more months' files, conform each to the bronze schema and union them."""
        if source_dfs := self.read_by_layout(months):
            return union_all(
                conform_to_schema(df, [FILE_MONTH], self.source_zone)
                for df in source_dfs
            )
        raise MissingFileError(f"no finished file to read in {self.folder}")

    def deliver(self, df: DataFrame, max_records_per_file: int = 0) -> None:
        """Write one landing file per ``file_month``, in a single pass and without a shuffle.

        Rows whose ``is_complete`` is false go to ``.part`` files. Each file is staged and then renamed into
        place, and existing files are never overwritten. ``max_records_per_file`` limits the rows in each Parquet
        part file; 0 means no limit.
        """
        file_name_col = file_name("file_month")
        if "is_complete" in df.columns:
            file_name_col = F.concat(
                file_name_col,
                F.when(F.col("is_complete"), "").otherwise(PARTIAL_FILE_SUFFIX),
            )
        output_df = df.withColumn("file", file_name_col).drop(
            "file_month", "is_complete"
        )

        staging_dir = f"{self.folder}/_arriving-{uuid.uuid4().hex}"
        files.create_temporary_folder(self.spark, staging_dir)
        enable_concurrent_writers(output_df.sparkSession)
        writer = output_df.write.option(
            "maxRecordsPerFile", max_records_per_file
        ).option(ROW_GROUP_OPTION, ROW_GROUP_ROWS)
        writer.partitionBy("file").parquet(staging_dir, mode="append")
        for partition in files.glob_names(self.spark, f"{staging_dir}/file=*"):
            files.move(
                self.spark,
                f"{staging_dir}/{partition}",
                f"{self.folder}/{partition.removeprefix('file=')}",
            )

    def _scan(self, months: list[str], schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*map(self.path, months))
        # With a single file the month is known, so use a literal instead of parsing the path for every row.
        return (
            df.withColumn(FILE_MONTH, F.lit(months[0]))
            if len(months) == 1
            else with_file_month(df)
        )

    def _schema(self, month: str) -> str:
        return self.spark.read.parquet(self.path(month)).schema.toDDL()
