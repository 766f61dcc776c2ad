"""Shared fixtures for the Spark session and input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import SKEW_SETTINGS, new_session, write_inputs
from wardstar.plans.warehouse.build import build_warehouse
from wardstar.session import build_session
from wardstar.sources.scratch import temporary_scratch

_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Tests are too short-lived to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", _SETTINGS)
    with temporary_scratch(session):
        yield session
    session.stop()


@pytest.fixture(params=["roomy", "crowded"])
def any_session(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Return a default session, or one that treats small groups as skewed and disables broadcasting."""
    return new_session(spark, SKEW_SETTINGS if request.param == "crowded" else {})


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the edge-case tables."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd_warehouse(
    spark: SparkSession, odd_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory containing only the warehouse built from the edge-case tables."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, odd_dir, warehouse_dir)
    return warehouse_dir
