import datetime as dt
import os
import tempfile

import pytest

from rxlake.session import get_session

# Fixed run time stamped on silver and gold rows in tests, equal to the
# timestamp the check SQL uses.
RUN_AT = dt.datetime(2025, 7, 1, 6, 0, 0)


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app="rxlake-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
