"""One local Spark session for all tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from carepath.session import get_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carepath-test-")
    session = get_session("local[4]", "carepath-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
