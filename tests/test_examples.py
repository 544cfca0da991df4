"""Hand-worked examples: a basic scenario and the edge cases.

All names and figures below are made up for the tests.
"""

from collections import Counter
from decimal import Decimal as D

import pytest

from tallyguard.operators import audit as A
from tallyguard.operators import distribution as S
from tallyguard.operators import references as R
from tallyguard.operators import totals as T
from tallyguard.schemas import CLIENT_SCHEMA, ORDER_SCHEMA


def _frames(spark, clients, orders):
    return (
        spark.createDataFrame(orders, ORDER_SCHEMA),
        spark.createDataFrame(clients, CLIENT_SCHEMA),
    )


@pytest.fixture
def scenario(spark):
    clients = [(11, "Delta Ltd"), (12, "Eko"), (12, "Eko"), (13, None)]
    orders = [
        (501, 11, D("40.00")),
        (502, 12, D("12.50")),
        (503, 12, D("7.00")), (503, 12, D("7.00")),
        (504, None, D("3.00")), (504, 11, D("3.00")),
        (505, 77, D("-2.00")),
        (None, 12, D("1.00")),
    ]
    return _frames(spark, clients, orders)


def test_report_in_order(scenario):
    orders, clients = scenario
    report = A.sort_report(A.quality_report(A.id_summary(orders, clients))).collect()
    assert [tuple(r) for r in report] == [
        (503, "repeated_pair"),
        (504, "null_client"),
        (505, "non_positive_value; orphan_client"),
        (None, "null_id"),
    ]
    unknown = R.orphan_client_ids(orders, clients).collect()
    assert [tuple(r) for r in unknown] == [(77, 1, 1, D("-2.00"))]


def test_totals_statistics_and_segments(scenario):
    orders, clients = scenario
    valid = A.valid_orders(A.id_summary(orders, clients))
    assert sorted(tuple(r) for r in valid.collect()) == [(501, 11, D("40.00")), (502, 12, D("12.50"))]
    totals = T.client_totals(valid, clients)
    assert [tuple(r) for r in T.sort_totals(totals).collect()] == [
        ("Delta Ltd", 1, D("40.00")), ("Eko", 1, D("12.50")), ("Eko", 1, D("12.50")), (None, 0, D("0.00")),
    ]
    stats = S.total_statistics_exact(totals)
    assert tuple(stats.first()) == (D("16.25"), D("12.50"), D("0.00"), D("40.00"))
    assert [r.client_name for r in S.above_mean(totals, stats).collect()] == ["Delta Ltd"]
    assert S.in_band(totals, stats).count() == 4


def test_raw_mean_leaves_out_missing_totals(spark):
    totals = spark.createDataFrame(
        [("a", 1, D("6.00")), ("b", 1, D("9.00")), ("c", 1, None)],
        "client_name string, order_count long, total_value decimal(20,2)",
    )
    assert [r.client_name for r in S.above_raw_mean(totals).collect()] == ["b"]


def test_exact_percentiles_without_shuffle_reuse(spark):
    values = spark.range(5000).selectExpr("cast((id * 7919) % 5003 as decimal(20,2)) AS total_value")
    truth = sorted(i * 7919 % 5003 for i in range(5000))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = S.exact_percentiles(values, "total_value", {"a": 0.1, "b": 0.5, "c": 0.9}, 16).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert list(got) == [truth[499], truth[2499], truth[4499]]


def test_edge_cases(spark):
    clients = [(1, "Twin"), (2, "Twin"), (3, None), (4, "Idle"), (None, "Ghost")]
    orders = [
        (200, 1, D("5.00")), (200, 1, D("5.00")),
        (201, 1, D("5.00")), (201, None, D("5.00")),
        (202, None, D("5.00")), (202, None, D("5.00")),
        (203, 1, D("5.00")), (203, 1, D("5.00")), (203, 2, D("5.00")),
        (204, 1, D("5.00")), (204, 1, D("-5.00")),
        (None, 99, D("5.00")), (None, 1, None),
        (205, 1, D("0.01")), (206, 2, D("30.00")), (207, 3, D("30.00")),
    ]
    o, c = _frames(spark, clients, orders)
    summary = A.id_summary(o, c)
    report = dict(tuple(r) for r in A.quality_report(summary).collect())
    assert report == {
        200: "repeated_pair",
        201: "null_client",
        202: "null_client; repeated_pair",
        203: "conflicting_client; repeated_pair",
        204: "non_positive_value; repeated_pair",
        None: "null_id; null_value; orphan_client",
    }
    valid = A.valid_orders(summary)
    assert sorted(r.id for r in valid.collect()) == [205, 206, 207]
    totals = T.client_totals(valid, c)
    assert Counter(tuple(r) for r in totals.collect()) == Counter([
        (None, 1, D("30.00")), ("Twin", 1, D("30.00")), ("Twin", 1, D("0.01")),
        ("Ghost", 0, D("0.00")), ("Idle", 0, D("0.00")),
    ])
    stats = S.total_statistics_exact(totals).first()
    assert tuple(stats) == (D("12.00"), D("0.01"), D("0.00"), D("30.00"))


def test_listed_twice_is_not_multiplied(spark):
    o, c = _frames(spark, [(1, "A"), (1, "A")], [(10, 1, D("10.00"))])
    totals = T.client_totals(A.valid_orders(A.id_summary(o, c)), c)
    assert [tuple(r) for r in totals.collect()] == [("A", 1, D("10.00")), ("A", 1, D("10.00"))]


def test_rounded_mean_and_raw_mean(spark):
    o, c = _frames(spark, [(1, "a"), (2, "b"), (3, "c")], [(10, 2, D("0.01")), (11, 3, D("0.01"))])
    totals = T.client_totals(A.valid_orders(A.id_summary(o, c)), c)
    stats = S.total_statistics_exact(totals)
    assert stats.first().mean_value == D("0.01")
    assert S.above_mean(totals, stats).count() == 0
    assert S.above_raw_mean(totals).count() == 2


def test_totals_beyond_eleven_digits_stay_exact(spark):
    orders = [(i, 1, D("99999999.99")) for i in range(11)]
    o, c = _frames(spark, [(1, "Big")], orders)
    totals = T.client_totals(A.valid_orders(A.id_summary(o, c)), c)
    assert totals.first().total_value == D("1099999999.89")
    assert T.total_overflow_clients(A.valid_orders(A.id_summary(o, c))).count() == 1


def test_empty_inputs(spark):
    o, c = _frames(spark, [(1, "a"), (2, "b")], [])
    totals = T.client_totals(A.valid_orders(A.id_summary(o, c)), c)
    stats = S.total_statistics_exact(totals)
    assert tuple(stats.first()) == (D("0.00"), D("0.00"), D("0.00"), D("0.00"))
    assert S.above_mean(totals, stats).count() == 0
    assert S.in_band(totals, stats).count() == 2
    o2, c2 = _frames(spark, [], [(1, 1, D("1.00"))])
    totals2 = T.client_totals(A.valid_orders(A.id_summary(o2, c2)), c2)
    assert tuple(S.total_statistics_exact(totals2).first()) == (None, None, None, None)


def test_renamed_labels_are_sorted_by_their_own_text(spark):
    o, c = _frames(spark, [(1, "a")], [(7, None, D("-1.00"))])
    summary = A.id_summary(o, c)
    default = A.quality_report(summary).first().reasons
    renamed = A.quality_report(
        summary, {"null_client": "a_missing_client", "non_positive_value": "z_not_positive"}
    ).first().reasons
    assert default == "non_positive_value; null_client"
    assert renamed == "a_missing_client; z_not_positive"


def test_five_report_job_accepts_empty_inputs(spark):
    import tempfile

    from tallyguard.plans import jobs

    clients = [(1, "a"), (2, "b"), (None, "c")]
    o, c = _frames(spark, clients, [])
    counts = dict(tuple(r) for r in jobs.five_reports(o, c, tempfile.mkdtemp(prefix="five-")).collect())
    assert counts == {
        "quality_report": 0,
        "client_totals": 3,
        "total_statistics_exact": 1,
        "clients_above_mean": 0,
        "clients_in_percentile_band": 3,
    }
    o2, c2 = _frames(spark, [], [(1, 1, D("1.00")), (None, 1, None)])
    counts2 = dict(tuple(r) for r in jobs.five_reports(o2, c2, tempfile.mkdtemp(prefix="five-")).collect())
    assert counts2 == {
        "quality_report": 2,
        "client_totals": 0,
        "total_statistics_exact": 1,
        "clients_above_mean": 0,
        "clients_in_percentile_band": 0,
    }


def test_command_line_runner_writes_the_five_reports(spark, data_root):
    import os
    import tempfile

    from tallyguard.__main__ import run

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "run")
    rows = {r["report"]: r["row_count"] for r in run(spark, f"{data_root}/sf0.001", out)}
    assert set(rows) == {"quality_report", "client_totals", "total_statistics_exact",
                         "clients_above_mean", "clients_in_percentile_band"}
    assert rows["total_statistics_exact"] == 1
    assert all(os.path.isdir(os.path.join(out, name)) for name in rows)
