import os
import tempfile

import pytest

from martforge.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "martforge-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-ck-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="martforge-test-")
