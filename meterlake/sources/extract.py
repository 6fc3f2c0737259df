"""Readers for an extract: source files consolidated into a few Parquet tables for analyses and simulations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.conform import conform_to_schema
from meterlake.operators.labels import label_trips, with_revenue
from meterlake.schemas import FILE_MONTH, PAYMENT_LOOKUP, PUBLISHED_COLUMNS, to_ddl


def to_landing_schema(df: DataFrame) -> DataFrame:
    """Convert an extract's trip table to the schema of a landing zone scan."""
    return df.withColumnRenamed("file_month", FILE_MONTH)


def to_bronze_records(df: DataFrame) -> DataFrame:
    """Conform an extract's trip table to the bronze schema, keeping the file month."""
    return conform_to_schema(to_landing_schema(df), keep=[FILE_MONTH])


@dataclass(frozen=True)
class Extract:
    """A directory of ``NAME.parquet`` tables. In the trip tables, ``file_month`` identifies each row's source file."""

    spark: SparkSession
    folder: str

    def raw_trips(self) -> DataFrame:
        """Read the original version of each monthly file."""
        return self._read("raw_trips", {**PUBLISHED_COLUMNS, "file_month": "string"})

    def incoming_trips(self) -> DataFrame:
        """Read subsequent deliveries: corrected files, new months and partial downloads."""
        columns = {
            **PUBLISHED_COLUMNS,
            "file_month": "string",
            "is_complete": "boolean",
        }
        return self._read("incoming_trips", columns)

    def finished_incoming_trips(self) -> DataFrame:
        """Read the incoming trips, excluding partial downloads."""
        return self.incoming_trips().filter("is_complete").drop("is_complete")

    def legacy_trips(self) -> DataFrame:
        """Read the legacy-format files with an inferred schema."""
        return self.spark.read.parquet(f"{self.folder}/legacy_trips.parquet")

    def payment_codes(self) -> DataFrame:
        """Read the extract's payment lookup table."""
        return self._read("payment_codes", PAYMENT_LOOKUP.columns)

    def payment_code_edits(self) -> DataFrame:
        """Read the proposed upserts to the payment lookup, numbered by ``batch_id``."""
        return self._read(
            "payment_code_edits", {"batch_id": "bigint", **PAYMENT_LOOKUP.columns}
        )

    def records(self) -> DataFrame:
        """Return ``raw_trips`` conformed to the bronze schema."""
        return to_bronze_records(self.raw_trips())

    def incoming_records(self) -> DataFrame:
        """Return ``finished_incoming_trips`` conformed to the bronze schema."""
        return to_bronze_records(self.finished_incoming_trips())

    def trips(self) -> DataFrame:
        """Return labelled ``raw_trips`` with the silver columns that do not depend on the payment lookup."""
        return label_trips(self.records())

    def priced_trips(self) -> DataFrame:
        """Return labelled ``raw_trips`` with all silver columns."""
        return with_revenue(self.trips(), self.payment_codes())

    def _read(self, table_name: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
