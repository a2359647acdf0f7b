import os

import pytest

from rillet.session import build_session


HERE = os.path.dirname(os.path.abspath(__file__))
# Python workers import test-defined models and the package from these folders.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [HERE, os.path.dirname(HERE)] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]", "rillet-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
