"""Shared pytest fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os

import pytest

from shipgauge.jobs.mart import store_mart
from shipgauge.session import create_session
from shipgauge.sources.staging import Staging
from tests.marketplace import generate_dirty_marketplace, write_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Reduce per-query overhead, since the suite runs thousands of tiny queries.
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Skew is measured in bytes, so compressing the tests' identical rows would hide it.
        "spark.shuffle.compress": "false",
        # Use a time zone with a DST gap at midnight, since results must not depend on the zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def staged(tmp_path_factory):
    """Return a function that writes the given tables to a new staging folder."""
    return lambda **tables: write_staging(tmp_path_factory.mktemp("staging"), **tables)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("odd"), **generate_dirty_marketplace())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_mart(spark, odd_dir, tmp_path_factory):
    return store_mart(
        Staging(spark, odd_dir), str(tmp_path_factory.mktemp("mart"))
    ).folder
