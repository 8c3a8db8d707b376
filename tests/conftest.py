"""Shared fixtures: one local Spark session, the sample-table folders, and small hand-made tables."""

from __future__ import annotations

import os

import pytest

from shipscope.session import local_session
from shipscope.sources.tables import TABLE_NAMES

@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="shipscope-tests")
    yield session


@pytest.fixture
def tmp_tables(tmp_path, spark):
    """Write small hand-made tables as Parquet under a fresh folder and return its path."""

    def write(**frames):
        from shipscope.sources.tables import SCHEMAS

        for name, rows in frames.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        for name in TABLE_NAMES:
            if name not in frames:
                spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
