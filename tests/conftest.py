"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from tidewatch.session import get_session
    checkpoint = tempfile.mkdtemp(prefix="tidewatch-test-")
    s = get_session("local[8]", conf={"spark.sql.shuffle.partitions": "8",
                                      "spark.checkpoint.dir": checkpoint,
                                      "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(checkpoint)
    yield s


@pytest.fixture(scope="session")
def tables_root() -> Path:
    return data_root()


@pytest.fixture(scope="session")
def sf001(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(tables_root) -> str:
    path = tables_root / "odd"
    if not path.exists():
        path = tables_root.parent / "odd"
    return str(path)
