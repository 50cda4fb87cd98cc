"""Shared fixtures: one local session for the whole run and the test-data folders."""

import os

import pytest

from shopstar.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # The shared work folder comes from spark.checkpoint.dir; shopstar.session picks a fresh local one if unset.
    session = build_session("local[8]", 8, "shopstar-tests", {"spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
