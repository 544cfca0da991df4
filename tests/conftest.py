import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tallyguard-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallyguard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("order_book", "client_book", "order_json", "client_json"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def multiset(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v

    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    return sorted((tuple(norm(x) for x in r) for r in rows), key=key)
