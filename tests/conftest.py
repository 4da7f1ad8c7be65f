"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1.

Tests that need those datasets are skipped when it is unset.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from idlemast.session import build_session
from tests import portfolios

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many plans once each, so the C1 JIT compiler and a small young generation perform best.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
        "spark.buffer.pageSize": "1m",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a realistic portfolio of about 1,400 towers."""
    return str(
        Path(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"))
        / "sf0.01"
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case portfolio with many nulls, duplicates, ties and rule boundary values."""
    return portfolios.write_tables(
        tmp_path_factory.mktemp("odd"), portfolios.generate_edge_case_portfolio(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every table with its schema and no rows."""
    return portfolios.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(portfolios.SCHEMAS, [])
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure: Callable[[dict[str, str]], None]) -> None:
    """Simulate cluster-scale execution on small tables: multiple partitions and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
