"""Shared fixtures: one local Spark session and DuckDB over the same tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
    from tickwise.session import get_spark

    ckpt = tempfile.mkdtemp(prefix="tickwise-test-ckpt-")
    session = get_spark("tickwise-tests", master="local[*]", shuffle_partitions=8,
                        **{"spark__checkpoint__dir": ckpt,
                           "spark__driver__memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    from tests.compare import duck_connection

    return duck_connection(sf_dir)
