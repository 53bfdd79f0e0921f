"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.messy_feeds import write_messy_tables
from tests.support.rows import settings
from tillhouse.operators import skew
from tillhouse.runtime.scratch import Scratch
from tillhouse.runtime.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            # Allow a failed task to be retried, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test with one that has daylight saving.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # On tiny tables, codegen takes longer than execution. See the `compiled` fixture.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_folder:
        yield scratch_folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def compiled(spark) -> Iterator[None]:
    """Enable codegen, matching Spark's defaults."""
    defaults = {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    }
    with settings(spark, defaults):
        yield


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths: key salting, upserts and no automatic broadcast joins."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PART", 4)
    monkeypatch.setattr("tillhouse.sources.warehouse.SMALL_TABLE_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
