"""Fixtures for the shared Spark session, sample data and test-specific input tables."""

import os
from pathlib import Path

import pytest

from muster.session import build_session
from muster.sources.inputs import Inputs
from muster.sources.storage import Warehouse
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC with its own DST transitions to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing full sets of realistic input tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that builds inputs from row lists keyed by table name. Omitted tables are empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
