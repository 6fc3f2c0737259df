"""Tests for the location and cleanup of scratch files, in local mode and on a cluster."""

import pytest
from pyspark.sql import functions as F

from meterlake.session import run_concurrently
from meterlake.sources import files, scratch


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.new_scratch_path(spark, "rows")


@pytest.mark.parametrize(
    ("below", "measures"),
    [(4, {"rows": 4, "total": 6}), (0, {"rows": 0, "total": None})],
)
def test_metrics_are_collected_during_materialization(spark, below, measures):
    numbers_df = spark.range(10).filter(F.col("id") < below).distinct()
    materialized_df, metrics = scratch.materialize_with_metrics(
        numbers_df, rows=F.count("*"), total=F.sum("id")
    )
    assert metrics == measures
    assert materialized_df.count() == below


def test_only_materialized_files_can_be_dropped(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = scratch.materialize(source_df)
    paths = materialized_df.inputFiles()
    for df in (source_df, materialized_df, materialized_df):
        scratch.drop_materialized(df)
    assert source_df.count() == 3
    assert paths and not any(files.exists(spark, path) for path in paths)
    with pytest.raises(ValueError, match="not in a temporary folder"):
        files.remove_temporary(spark, str(tmp_path / "given"))


def test_materialize_step_cleans_up_only_its_own_intermediates(spark):
    source_df = scratch.materialize(spark.range(4))
    intermediate_files = []
    other_thread_dfs = []

    def run_step():
        even_df = scratch.materialize(source_df.filter("id % 2 = 0"))
        doubled_df = scratch.materialize_step(lambda: even_df.union(even_df))
        intermediate_files.extend([*even_df.inputFiles(), *doubled_df.inputFiles()])
        other_thread_dfs.extend(
            run_concurrently(spark, lambda: scratch.materialize(spark.range(5)))
        )
        return doubled_df.union(even_df)

    result_df = scratch.materialize_step(run_step)
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert [df.count() for df in (source_df, *other_thread_dfs, result_df)] == [4, 5, 6]
