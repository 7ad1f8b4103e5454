"""Fixture providing a DuckDB connection to the text corpus tables."""

import pytest

from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def corpus(data_root):
    with connect_duckdb(data_root / "sf0.001") as connection:
        yield connection
