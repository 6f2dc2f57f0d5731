"""Shared fixtures: one local Spark session per test run, input folders, DuckDB views.

Input tables are read from the folder named by the TEST_DATA_DIR environment
variable, which holds the scale folders sf0.001, sf0.01 and sf0.1 and the
``odd`` folder of nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from reviewlake.session import build_session


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="reviewlake-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "reviewlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


