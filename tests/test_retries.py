"""Tests that results are unchanged when tasks fail partway and are retried, as after an executor loss."""

from functools import partial

import pytest
from pyspark import TaskContext

from meterlake.jobs import bronze
from meterlake.operators import star
from meterlake.operators.labels import label_trips
from meterlake.operators.sampling import stratified_sample
from meterlake.schemas import TRIP_NATURAL_KEY
from meterlake.sources.extract import Extract
from tests.support import assert_same_rows


def with_failing_first_attempts(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def records(spark, odd_extract):
    return Extract(spark, odd_extract).records()


def test_month_overwrite_is_exactly_once_under_task_retries(lake, records):
    bronze.overwrite_months(lake, records, ["2025-03"])
    expected = lake.bronze.read().drop("ingested_at").toArrow()
    bronze.overwrite_months(lake, with_failing_first_attempts(records), ["2025-03"])
    assert_same_rows(lake.bronze.read().drop("ingested_at"), expected)


@pytest.mark.parametrize(
    "operator",
    [
        partial(star.with_trip_keys, clustered=True),
        partial(stratified_sample, strata=["vendor_id"], one_in=9),
    ],
    ids=["keys", "sample"],
)
def test_keys_and_samples_are_deterministic_under_task_retries(records, operator):
    trips_df = label_trips(records).select(*TRIP_NATURAL_KEY, *star.TIE_BREAKERS)
    assert_same_rows(
        operator(with_failing_first_attempts(trips_df)), operator(trips_df)
    )
