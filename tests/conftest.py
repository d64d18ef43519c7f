"""Shared fixtures for the Spark session and input table directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from emberlake.plans.lake import Lake
from emberlake.scratch import CHECKPOINT_SETTING
from emberlake.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session with an unusual time zone to expose any dependence on that setting."""
    session = build_session(
        "emberlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the sample tables."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write synthetic edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return a lake with no published tables."""
    return Lake.at(str(tmp_path / "lake"))


@pytest.fixture
def large_inputs(settings) -> None:
    """Plan small tables like large ones: profiled first, and never broadcast automatically."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
