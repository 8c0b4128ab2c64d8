"""Shared fixtures: a single Spark session and the snapshots used to test queries."""

import os
from pathlib import Path

import pytest

from landfall.operators.skew import HOT_ROWS_SETTING
from landfall.runtime import build_session
from tests.support.awkward_lake import write_edge_case_lake, write_empty_lake
from tests.support.site import IngestionHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "landfall-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    return write_edge_case_lake(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_empty_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_SNAPSHOTS", "sf0.01,awkward").split(","),
)
def lake(request, data_dir) -> str:
    """Return a snapshot path: the hand-built ``awkward`` (edge case) or ``empty`` one, or one in ``TEST_DATA_DIR``."""
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_lake")
    return str(data_dir / request.param)


@pytest.fixture
def site(spark, tmp_path) -> IngestionHarness:
    return IngestionHarness(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-input code paths: disable broadcast joins and partition coalescing, and lower the hot key threshold."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            HOT_ROWS_SETTING: "2",
        }
    )
