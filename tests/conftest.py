"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from ledgerline.session import build_session

# Python-side timestamps are rendered in UTC, like the Spark session.
os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerline-tests", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
