"""Shared fixtures: a local SparkSession and the tables used to compare query results."""

import os
import uuid
from pathlib import Path

import pytest

from farelake.runtime.session import build_session
from farelake.sources.lake import Lake
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import connect_duckdb


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare queries on this folder, absolute or under TEST_DATA_DIR, "
        "instead of on sf0.001 with odd rows added",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory):
    if tables_option := request.config.getoption("--tables", None):
        return str(data_root / tables_option)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def lake(tmp_path):
    return Lake.at(tmp_path / "lake", table=f"summary_{uuid.uuid4().hex}")
