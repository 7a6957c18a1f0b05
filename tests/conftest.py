import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from changeflow.session import build_session
    extra = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4",
             "spark.default.parallelism": "4"}
    session = build_session("changeflow-tests", master="local[4]", extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="changeflow-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    path = f"{data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture()
def workspace(spark):
    from changeflow.session import new_workspace
    return new_workspace(spark, "test")
