"""Scratch storage in the cluster's shared checkpoint directory, where it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meterlake.session import is_local
from meterlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. Its contents are deleted when the application exits."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_get_application_folder(spark, checkpoint_dir)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _STEP_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the named aggregates over all rows, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then drop the intermediate scratch tables it created in this thread."""
    intermediate_dfs: list[DataFrame] = []
    context_token = _STEP_TABLES.set(intermediate_dfs)
    try:
        result_df = step()
    finally:
        _STEP_TABLES.reset(context_token)
    materialized_df = materialize(result_df)
    for df in intermediate_dfs:
        drop_materialized(df)
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that is no longer needed. No-op for any other DataFrame."""
    if path := _MATERIALIZED_PATHS.pop(df, None):
        files.remove_temporary(df.sparkSession, path)


@cache
def _get_application_folder(spark: SparkSession, shared: str | None) -> str:
    if shared is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared = tempfile.gettempdir()
    app_dir = f"{shared.rstrip('/')}/meterlake-{uuid.uuid4().hex[:12]}"
    files.create_temporary_folder(spark, app_dir)
    return app_dir
