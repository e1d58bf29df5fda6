import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tweets", "tweet_json", "places", "replies")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="postlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def connect(sf: str):
        if sf not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in TABLES:
                path = os.path.join(sf_dir(sf), f"{name}.parquet")
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
            cache[sf] = con
        return cache[sf]

    return connect
