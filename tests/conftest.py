"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from logtally.session import build_session
from tests.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = set()

    def set_conf(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(settings):
    """Force large-table code paths on small data: no broadcast, salted keys, many partitions, large top-N limits."""
    settings(
        {
            "spark.logtally.broadcastBytes": "0",
            "spark.logtally.rowsPerSalt": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.optimizer.windowGroupLimitThreshold": "3",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_route(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
