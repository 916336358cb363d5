"""Shared fixtures: one local Spark session and the test tables folders."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlens.session import local_session
from ledgerlens.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoint"))
    session = local_session(app="ledgerlens-tests", cores=4, shuffle_partitions=4, checkpoint_dir=checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
