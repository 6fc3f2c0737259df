"""The data lake: bronze, silver and gold namespaces under one root directory."""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import SparkSession

from meterlake import schemas
from meterlake.schemas import TableSpec
from meterlake.session import enable_concurrent_writers
from meterlake.sources import files
from meterlake.sources.scratch import new_scratch_path
from meterlake.sources.tables import (
    MonthlyTable,
    SnapshotTable,
    Table,
    sql_string_literal,
    get_table_class,
)

LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Provides access to the tables under ``root``, registering each in the catalog on first use.

    ``prefix`` is prepended to the namespace names so that multiple lakes can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"a namespace prefix takes lower-case letters, digits and _, got {prefix!r}"
            )
        enable_concurrent_writers(spark)
        self.spark = spark
        # The catalog would resolve a relative location against its warehouse directory.
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._layers: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with unique namespaces, whose files are deleted when the application exits."""
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            prefix=f"scratch_{uuid.uuid4().hex[:8]}_",
        )

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog namespace, creating it if it does not exist."""
        name = f"{self.prefix}{layer}"
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_string_literal(f'{self.root}/{layer}')}"
            )
            self._layers.add(layer)
        return name

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``. It is empty if it has never been written."""
        with self._lock:
            if spec.qualified_name not in self._tables:
                name = f"{self.namespace(spec.layer)}.{spec.name}"
                table = get_table_class(spec)(
                    self.spark, spec, name, self._location(spec)
                )
                table.attach()
                self._tables[spec.qualified_name] = table
            return self._tables[spec.qualified_name]

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table's directory exists. Unlike ``table``, this creates nothing."""
        return files.exists(self.spark, self._location(spec))

    @property
    def bronze(self) -> MonthlyTable:
        return self.table(schemas.BRONZE_TRIPS)

    @property
    def payment_lookup(self) -> SnapshotTable:
        return self.table(schemas.PAYMENT_LOOKUP)

    @property
    def silver(self) -> MonthlyTable:
        return self.table(schemas.SILVER_TRIPS)

    @property
    def dim_date(self) -> SnapshotTable:
        return self.table(schemas.DIM_DATE)

    @property
    def dim_vendor(self) -> SnapshotTable:
        return self.table(schemas.DIM_VENDOR)

    @property
    def dim_payment_type(self) -> SnapshotTable:
        return self.table(schemas.DIM_PAYMENT_TYPE)

    @property
    def fact(self) -> MonthlyTable:
        return self.table(schemas.FACT_TRIPS)

    @property
    def indicators(self) -> SnapshotTable:
        return self.table(schemas.INDICATORS)

    @property
    def check_results(self) -> SnapshotTable:
        return self.table(schemas.CHECK_RESULTS)

    def _location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"
