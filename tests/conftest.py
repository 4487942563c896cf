"""Shared fixtures: one local session for the whole run and the test table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="quarry-tests",
        spark__sql__shuffle__partitions="4",
        spark__ui__showConsoleProgress="false",
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    folder = data_root / "odd"
    if not folder.exists():
        folder = data_root.parent / "odd"
    return str(folder)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
