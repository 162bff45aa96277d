"""Shared fixtures for the Spark session and input datasets."""

import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from crewledger.session import build_session
from crewledger.sinks.store import Store
from tests.support.awkward import make_edge_case_tables
from tests.support.dataset import BACKGROUND_EXECUTOR, Dataset
from tests.support.frames import settings, write_tables
from tests.support.tiny import TINY_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "10000",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Bucharest",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic production-scale inputs."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plans of DataFrames written from the test thread, in order."""
    plans = []
    test_thread = threading.current_thread()
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        if threading.current_thread() is test_thread:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Dataset(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def tiny(spark, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("tiny"), **TINY_TABLES))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def early_start(request):
    """Precompute job results for the selected tests in the background while other tests run."""
    for item in request.session.items:
        if "stated_job" in item.fixturenames:
            params = item.callspec.params
            if params["tables"] != "sample" or "TEST_DATA_DIR" in os.environ:
                request.getfixturevalue(params["tables"]).start(params["stated_job"])
    yield
    BACKGROUND_EXECUTOR.shutdown(cancel_futures=True)
