"""Writing reports and reading them back loses nothing (rows made up for the test)."""

import tempfile
from collections import Counter
from decimal import Decimal as D

from tallyguard.schemas import CLIENT_TOTALS_SCHEMA
from tallyguard.sources.sinks import roundtrip
from tallyguard.workspace import new_run_dir, shared_dir

ROWS = [
    (None, 0, D("0.00")),
    ("", 1, D("0.01")),
    ("  Ana  ", 2, D("10.10")),
    ('Zé "Quote" Ünïcode', 3, D("999999999999999999.99")),
    ("x" * 2000, 4, D("1234.50")),
    ("  Ana  ", 2, D("10.10")),
]


def test_parquet_and_json_copies_read_back_exactly(spark):
    df = spark.createDataFrame(ROWS, CLIENT_TOTALS_SCHEMA)
    copies = roundtrip(df, tempfile.mkdtemp(prefix="sink-test-"))
    for fmt, back in copies.items():
        assert back.schema == CLIENT_TOTALS_SCHEMA, fmt
        assert Counter(tuple(r) for r in back.collect()) == Counter(ROWS), fmt


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root + "/runs/job-") and first != second
