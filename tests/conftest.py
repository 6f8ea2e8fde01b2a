"""Shared fixtures for the Spark session, source tables and warehouses."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from opsmetrics.session import CHECKPOINT_DIR, build_session
from opsmetrics.sources.readers import Sources
from opsmetrics.sources.warehouse import Warehouse
from tests.support import write_sources

# Each Hypothesis example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            # A time zone with daylight saving exposes naive timestamps that are mistakenly treated as instants.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the group's warehouse"))


@pytest.fixture
def sources(spark, tmp_path_factory) -> Callable[..., Sources]:
    """Return a factory that builds source tables from records; omitted tables are empty."""
    return lambda **records: Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **records)
    )
