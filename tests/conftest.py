import os
import tempfile

import duckdb
import pytest

from lectern.session import build_session

TABLES = ["courses", "chapters", "boring_words", "chapter_views", "view_exports", "subtitles",
          "app_logs", "numbers", "later_subtitles", "lectures", "staff_accounts"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lectern-tests", shuffle_partitions=8,
                            spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lectern-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="lectern-test-")
