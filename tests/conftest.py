from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterlake import Lake, LandingZone, build_session
from tests.odd_extract import write_edge_case_extract
from tests.support import make_payment_lookup


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow one task failure, as on a cluster, so that tests can exercise task retries.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{folder}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_extract() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_extract(folder)
    return str(folder)


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    """Return a temporary lake containing only the payment lookup table."""
    lake = Lake.scratch(spark)
    lake.payment_lookup.overwrite(make_payment_lookup(spark))
    return lake


@pytest.fixture
def landing(spark: SparkSession, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing zone"))
