import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from trawl.session import build_session

    scratch = tempfile.mkdtemp(prefix="trawl-tests-")
    session = build_session(
        "local[4]",
        "trawl-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from trawl.session import scratch_path

    return lambda name: scratch_path(spark, name)
