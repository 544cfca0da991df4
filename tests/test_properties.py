"""Random small order books checked against a plain-Python evaluation of the rules."""

from collections import Counter, defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyguard.operators import audit as A
from tallyguard.operators import distribution as S
from tallyguard.schemas import CLIENT_SCHEMA, ORDER_SCHEMA

ids = st.one_of(st.none(), st.integers(1, 6))
clients_ids = st.one_of(st.none(), st.integers(1, 5))
values = st.one_of(st.none(), st.sampled_from([D("-1.00"), D("0.00"), D("0.01"), D("5.00")]))
orders_st = st.lists(st.tuples(ids, clients_ids, values), max_size=14)
clients_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.just("c")), max_size=5)


def expected_report(orders, clients):
    known = {c for c, _ in clients if c is not None}
    reasons = defaultdict(set)
    by_id = defaultdict(list)
    for i, c, v in orders:
        if i is None:
            reasons[None].add("null_id")
        if c is None:
            reasons[i].add("null_client")
        if v is None:
            reasons[i].add("null_value")
        elif v <= 0:
            reasons[i].add("non_positive_value")
        if c is not None and c not in known:
            reasons[i].add("orphan_client")
        if i is not None:
            by_id[i].append(c)
    for i, cs in by_id.items():
        if len({c for c in cs if c is not None}) > 1:
            reasons[i].add("conflicting_client")
        if any(n > 1 for n in Counter(cs).values()):
            reasons[i].add("repeated_pair")
    return {i: "; ".join(sorted(r)) for i, r in reasons.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=orders_st, clients=clients_st)
def test_report_and_valid_orders_partition_the_ids(spark, orders, clients):
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    c = spark.createDataFrame(clients, CLIENT_SCHEMA)
    summary = A.id_summary(o, c)
    report = {r.id: r.reasons for r in A.quality_report(summary).collect()}
    assert report == expected_report(orders, clients)
    valid = {r.id for r in A.valid_orders(summary).collect()}
    all_ids = {i for i, _, _ in orders if i is not None}
    assert valid | {i for i in report if i is not None} == all_ids
    assert not valid & set(report)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(vals=st.lists(st.integers(0, 30), max_size=60), parts=st.integers(1, 7))
def test_exact_percentiles_match_sorting(spark, vals, parts):
    df = spark.createDataFrame([(D(v) / 100,) for v in vals], "total_value decimal(20,2)")
    got = S.exact_percentiles(df, "total_value", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, parts).first()
    srt = sorted(D(v) / 100 for v in vals)
    for name, p in (("p10", D("0.1")), ("p50", D("0.5")), ("p90", D("0.9"))):
        if not srt:
            assert got[name] is None
        else:
            pos = max(1, int((p * len(srt)).to_integral_value(rounding="ROUND_CEILING")))
            assert got[name] == srt[pos - 1]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=orders_st, clients=clients_st, parts=st.integers(1, 5))
def test_laws_of_valid_orders_and_totals(spark, orders, clients, parts):
    from tallyguard.operators import totals as T

    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    c = spark.createDataFrame(clients, CLIENT_SCHEMA)
    valid = A.valid_orders(A.id_summary(o, c))
    valid_rows = sorted(tuple(r) for r in valid.collect())
    # Accepting is idempotent: the accepted orders accept themselves.
    again = A.valid_orders(A.id_summary(valid, c))
    assert sorted(tuple(r) for r in again.collect()) == valid_rows
    # Results do not depend on how the input is partitioned.
    spread = A.valid_orders(A.id_summary(o.repartition(parts), c.repartition(parts)))
    assert sorted(tuple(r) for r in spread.collect()) == valid_rows
    # Per distinct client id, totals add up to the accepted money.
    by_id = T.client_totals_by_id(valid, c).collect()
    assert sum(r.total_value for r in by_id) == sum(r[2] for r in valid_rows)
    assert sum(r.order_count for r in by_id) == len(valid_rows)
