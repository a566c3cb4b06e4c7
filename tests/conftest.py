"""A local Spark session shared by the tests, with its own checkpoint folder."""

from __future__ import annotations

import tempfile

import pytest

from vitrine.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-test-ckpt-"))
    yield session
    session.stop()
