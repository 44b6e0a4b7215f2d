import os
import tempfile

import pytest

from gridlytics.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the Parquet tables at one scale (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "gridlytics-tests", partitions=8)
    if not (s.sparkContext.getCheckpointDir() or s.conf.get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlytics-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")
