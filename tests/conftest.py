"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from newsift.operators.lookup import BROADCAST_LIMIT_OPTION
from newsift.session import build_session, session_options
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), like=small)


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory):
    empty_tables = dict.fromkeys(awkward_tables.ROWS, [])
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), like=small, **empty_tables
    )


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    limits = {
        BROADCAST_LIMIT_OPTION: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(spark, limits):
        yield
