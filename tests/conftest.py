import os
import tempfile

import pytest

from driftwood.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("driftwood-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="driftwood-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.path.dirname(data_root), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            return candidate
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(spark):
    from driftwood.session import run_folder
    return run_folder(spark, "test")
