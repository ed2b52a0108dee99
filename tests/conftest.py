import os
import tempfile

import pytest

from tessel.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("tessel-tests", master="local[8]", shuffle_partitions=8)
    s.conf.set("spark.sql.session.timeZone", "UTC")
    if s.sparkContext.getCheckpointDir() is None and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessel-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
