import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shoplens.session import build_session

    session = build_session(master="local[4]", app_name="shoplens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def mid_dir(request):
    """The mid-size tables and the small copy with NULLs, repeated rows and
    repeated keys."""
    return os.path.join(data_root(), request.param)
