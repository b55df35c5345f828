import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import SparkSession

from tastemill.cluster import SizeThreshold
from tastemill.session import create_local_session
from tastemill.settings import DEFAULTS, Settings
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables

MAX_CONCURRENT_JOBS = 5

# Thresholds low enough for a few dozen rows to exercise the large-table code paths.
TIGHT_LIMITS = {
    SizeThreshold.BROADCAST_ROWS: 3,
    SizeThreshold.TASK_ROWS: 8,
    SizeThreshold.INDEX_BYTES: 16_000,
    SizeThreshold.QUERY_BYTES: 64_000,
    SizeThreshold.TASK_QUERIES: 16,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Fail on implicit cross joins caused by a missing join key.
        "spark.sql.crossJoin.enabled": "false",
        # On tables this small, JIT optimisation costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = create_local_session("tests", 4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def started_runs() -> dict[str, dict]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, started_runs: dict[str, dict]
) -> Callable:
    """Run the cases of a test parametrized by ``job`` concurrently.

    The returned function gives the current case's ``run(job)`` result or re-raises its exception.
    Jobs on small tables are mostly idle, so the first case runs all selected jobs in a thread pool.
    """
    cases = [
        case for case in request.session.items if case.function is request.function
    ]

    def get_result(run: Callable) -> Any:
        if cases[0].nodeid not in started_runs:
            with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
                jobs = (case.callspec.params["job"] for case in cases)
                started_runs[cases[0].nodeid] = {
                    job: pool.submit(run, job) for job in jobs
                }
        return started_runs[cases[0].nodeid][
            request.node.callspec.params["job"]
        ].result()

    return get_result


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    """Return the default settings with an output directory shared by all runs in one test."""
    return replace(DEFAULTS, output_dir=str(tmp_path / "output"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    for threshold, value in TIGHT_LIMITS.items():
        spark.conf.set(threshold.key, str(value))
    yield
    for threshold in TIGHT_LIMITS:
        spark.conf.unset(threshold.key)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(request: pytest.FixtureRequest) -> str:
    """Run a test once below the size thresholds (broadcast) and once above them (shuffle)."""
    if request.param == "shuffled":
        request.getfixturevalue("tight_limits")
    return request.param
