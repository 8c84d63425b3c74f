"""Shared fixtures: one local session per test run and the test data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the raw tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="marquee-case-")
