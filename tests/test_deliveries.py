"""Worked examples of what delivered files change over time (files made up for the test)."""

from datetime import date, datetime
from decimal import Decimal as D

from tallyguard.plans import deliveries
from tallyguard.schemas import LINE_SCHEMA


def _at(hour):
    return datetime(2026, 1, 5, hour)


def _store(spark, folder, orders, clients):
    for name, files in (("order_json", orders), ("client_json", clients)):
        rows = [(f, n, text, _at(hour)) for f, hour, texts in files for n, text in enumerate(texts, 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_names_of_clients_over_time(spark, tmp_path):
    clients = [
        ("a", 1, ['{"id":1,"name":"Ana"}', '{"id":2,"name":null}', '{"id":null,"name":"x"}', "not json"]),
        ("b", 2, ['{"id":1,"name":"Ana"}', '{"id":3,"name":"first"}', '[{"id":3,"name":"x"},{"id":3,"name":"last"}]']),
        ("d", 3, ['{"id":1,"name":"ana"}', '{"id":2,"name":"Bo"}']),
        # Landed with d, which is later by name and so counts for client 1.
        ("c", 3, ['{"id":1,"name":"tie"}']),
        ("e", 4, ['{"id":1,"name":"Ana"}', '{"id":2,"name":null}', '{"id":2,"name":null}']),
    ]
    folder = _store(spark, tmp_path, [("o", 1, ["{}"])], clients)
    got = sorted(map(tuple, deliveries.client_name_history(spark, folder).collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        (1, "Ana", _at(1), _at(3)), (1, "ana", _at(3), _at(4)), (1, "Ana", _at(4), None),
        (2, None, _at(1), _at(3)), (2, "Bo", _at(3), _at(4)), (2, None, _at(4), None),
        (3, "last", _at(2), None),
    ]


def _order(i, client=1, value=10):
    return f'{{"id":{i},"client_id":{client},"value":{value}}}'


def test_orders_lost_to_files_sent_twice(spark, tmp_path):
    first = [_order(1), _order(2, value=0), _order(3, client=9), _order(4, value=2.5), _order(5)]
    orders = [
        ("in/2026-01-02/a.jsonl", 1, first),
        ("in/2026-01-02/a-resent.jsonl", 2, first),
        ("in/2026-01-03/b.jsonl", 1, [_order(5), _order(6, value=7), _order(8)]),
        ("in/2026-01-03/b-resent.jsonl", 2, [_order(6, value=8), _order(6, value=8), _order(4), _order(7)]),
        ("in/2026-01-04/c-resent.jsonl", 2, ["not json"]),
    ]
    folder = _store(spark, tmp_path, orders, [("c", 1, ['{"id":1,"name":"Ana"}'] * 2)])
    got = {r[0].rsplit("/", 1)[1]: tuple(r[1:]) for r in deliveries.resent_file_impact(spark, folder).collect()}
    # Lost are 1, 4 and 6; order 5 repeats anyway, 2 and 3 were never accepted, and 7 is new.
    assert got == {
        "a-resent.jsonl": (True, 2, D("12.50")),
        "b-resent.jsonl": (False, 2, D("9.50")),
        "c-resent.jsonl": (False, 0, D("0.00")),
    }
    daily = sorted(map(tuple, deliveries.client_daily_totals(spark, folder).collect()))
    assert daily == [(1, date(2026, 1, 3), 2, D("20.00"))]
