"""Shared fixtures: one local Spark session per test run and the test-data folder.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.  Job outputs go to a fresh temporary
folder per run, recorded as the session's warehouse.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from mise.session import WAREHOUSE_KEY, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="mise-tests", cores="4", partitions=8)
    session.conf.set(WAREHOUSE_KEY, tempfile.mkdtemp(prefix="mise-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
