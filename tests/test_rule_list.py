"""Rule lists chosen by the caller: one left out, one added (orders made up for the test)."""

from decimal import Decimal as D

import pytest

from tallyguard.operators import audit as A
from tallyguard.operators.rule_list import ORDER_RULES, audited_rows, found_reasons, row_rule
from tallyguard.schemas import CLIENT_SCHEMA, NON_POSITIVE_VALUE, ORDER_SCHEMA
from tests.conftest import multiset, rows_of

ORDERS = [
    (1, 10, D("20.00")), (2, 10, D("-3.00")), (3, 10, D("9000.00")), (4, 10, D("9000.00")), (4, 11, D("1.00")),
    (5, None, None), (6, 99, D("0.00")), (None, 10, D("7.00")), (None, 10, D("7000.00")), (7, 10, D("5000.00")),
    (8, None, D("1.00")), (8, None, D("1.00")), (9, 11, D("1.00")), (9, None, D("1.00")),
]


def _inputs(spark):
    clients = spark.createDataFrame([(10, "Ana"), (10, "Ana"), (11, "Bo"), (None, "x")], CLIENT_SCHEMA)
    return spark.createDataFrame(ORDERS, ORDER_SCHEMA), clients


def test_leaving_out_and_adding_a_rule(spark):
    rules = [r for r in ORDER_RULES if r.label != NON_POSITIVE_VALUE] + [row_rule("large_value", "value > 5000")]
    rows = audited_rows(*_inputs(spark), rules)
    reasons = {
        1: None, 2: None, 3: "large_value", 4: "conflicting_client; large_value", 5: "null_client; null_value",
        6: "orphan_client", None: "large_value; null_id", 7: None, 8: "null_client; repeated_pair", 9: "null_client",
    }
    want = [(i, c, v, reasons[i] is None, reasons[i]) for i, c, v in ORDERS]
    assert multiset(rows_of(rows)) == multiset(want)


def test_the_usual_rules_give_the_usual_report(spark):
    orders, clients = _inputs(spark)
    assert multiset(rows_of(found_reasons(orders, clients, ORDER_RULES))) == multiset(
        rows_of(A.quality_report(A.id_summary(orders, clients)))
    )


def test_rules_share_one_scan_and_need_distinct_labels(spark, data_root):
    folder = f"{data_root}/sf0.001"
    orders, clients = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("order_book", "client_book"))
    found = found_reasons(orders, clients, ORDER_RULES)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("order_book.parquet") == 1
    assert found_reasons(orders, clients, []).count() == 0
    with pytest.raises(ValueError, match="share a label"):
        found_reasons(orders, clients, [*ORDER_RULES, row_rule("null_id", "true")])
