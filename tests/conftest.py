from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline.session import build_session
from ledgerline.sources.warehouse import shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledgerline-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder for one test, under the session's checkpoint folder."""
    base = shared_dir(spark).removeprefix("file:")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=base)
