"""Streaming jobs over a small inbox: restart without loss or repeats.

The delivered lines below are made up for the test.
"""

import os
import tempfile
from decimal import Decimal as D

import pytest

from tallyguard.functions.rows import repeat_rows
from tallyguard.operators import audit as A
from tallyguard.schemas import CLIENT_SCHEMA, LINE_SCHEMA, ORDER_SCHEMA
from tests.conftest import multiset, rows_of

FILES = {
    "a.jsonl": ['{"id":1,"client_id":10,"value":5.00}', '{"id":2,"client_id":11,"value":"7,5"}', "not json"],
    "b.jsonl": ['[{"id":3,"client_id":10,"value":1},{"id":4,"client_id":99,"value":2}]', ""],
    "c.jsonl": ['{"id":1,"client_id":10,"value":5.00}', '{"id":"5","client_id":10,"value":1}'],
}


def _deliver(spark, inbox, names):
    for name in names:
        rows = [(name, i + 1, text, None) for i, text in enumerate(FILES[name])]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{inbox}/delivery={name.replace('.', '_')}"
        )


def _all_lines(spark):
    rows = [(n, i + 1, t, None) for n, lines in FILES.items() for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_rule_counts_come_from_the_stored_audit(spark):
    clients = spark.createDataFrame([(10, "Ana"), (11, "Bia")], CLIENT_SCHEMA)
    rows = [(1, 10, D("5")), (1, 10, D("5")), (1, 11, None), (2, 99, D("0")), (2, 99, D("-1")), (3, None, D("1")),
            (None, 10, D("1")), (None, 10, None), (None, None, D("0")), (None, 99, D("2")), (4, 11, D("3"))]
    for orders in (spark.createDataFrame(rows, ORDER_SCHEMA), spark.createDataFrame([], ORDER_SCHEMA)):
        pairs = A.known_pairs(orders, clients)
        want = A.rule_counts_from_pairs(pairs, A.rule_label_rows(spark))
        got = A.rule_counts_from_summary(A.counted_summary_from_pairs(pairs))
        assert multiset(rows_of(got)) == multiset(rows_of(want))


def test_rows_are_repeated_in_bounded_lists(spark):
    counts = {"a": 0, "b": 1, "c": 4096, "d": 10_000}
    rows = spark.createDataFrame(list(counts.items()), "name string, n long")
    got = {r.name: r["count"] for r in repeat_rows(rows, "n").groupBy("name").count().collect()}
    assert got == {k: n for k, n in counts.items() if n}
