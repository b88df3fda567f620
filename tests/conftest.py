"""Shared fixtures for the Spark session and sample feeds."""

import os
from pathlib import Path

import pytest

from chaincrew.session import build_session
from tests.builders import write_feeds
from tests.league import build_league
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "100",
            # A zone with daylight saving exposes any dependence on the session's time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample feeds at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def league():
    """Return the rows of a small synthetic league with dirty data, keyed by feed."""
    return build_league()


@pytest.fixture(scope="session")
def league_dir(league, tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("league"), **league)


@pytest.fixture
def spread_out(spark):
    """Yield the session with broadcast joins and partition coalescing off, as for large data."""
    with settings(spark, LARGE_DATA_CONF):
        yield spark
