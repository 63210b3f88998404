import os
import shutil
import tempfile

import duckdb
import pytest

from chalkline.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="chalkline-tests", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="chalkline-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


@pytest.fixture(scope="session")
def duck(data_root):
    con = duckdb.connect()
    for f in os.listdir(data_root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_root, f)}'")
    return con
