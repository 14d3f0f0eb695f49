"""Shared fixtures: a local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from linetally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="linetally-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
