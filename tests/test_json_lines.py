"""How delivered lines read, line by line (lines made up for the test)."""

from decimal import Decimal as D

from tallyguard.schemas import CLIENT_SCHEMA, ORDER_SCHEMA
from tallyguard.sources import json_lines as J

CASES = [
    ('{"id":1,"client_id":1,"value":10.5}', [(1, 1, D("10.50"))], None),
    ('{"id":2,"client_id":1}', [(2, 1, None)], None),
    ('{"id":3,"client_id":1,"value":1.005}', [(3, 1, D("1.01"))], None),
    ('{"id":4,"client_id":1,"value":0.004}', [(4, 1, D("0.00"))], None),
    ('{"id":5,"client_id":1,"value":"12.30"}', [(5, 1, D("12.30"))], None),
    ('{"id":6,"client_id":1,"value":"abc"}', [(6, 1, None)], "bad_field"),
    ('{"id":7,"client_id":1,"value":100000000.00}', [(7, 1, None)], "bad_field"),
    ('{"id":"8","client_id":1,"value":1}', [(None, 1, D("1.00"))], "bad_field"),
    ('{"id":9,"client_id":1,"value":1,"extra":true}', [(9, 1, D("1.00"))], None),
    ('[{"id":10,"client_id":1,"value":1},{"id":11,"client_id":2,"value":2}]',
     [(10, 1, D("1.00")), (11, 2, D("2.00"))], None),
    ('{"ID":12,"client_id":1,"value":1}', [(None, 1, D("1.00"))], None),
    ('{"id":13,"client_id":1,"value":"12,30"}', [(13, 1, D("1230.00"))], None),
    ('{"id":14,"client_id":1,"value":"-0,5"}', [(14, 1, D("-5.00"))], None),
    ("not json", [(None, None, None)], "not_json"),
    ("<html><body>503</body></html>", [(None, None, None)], "not_json"),
    ('{"id":1} trailing', [(None, None, None)], "not_json"),
    ('{"id":1}{"id":2}', [(None, None, None)], "not_json"),
    ('{"id":1}] x', [(None, None, None)], "not_json"),
    ('{"id":1}} x', [(None, None, None)], "not_json"),
    ("{'id':1}", [(None, None, None)], "not_json"),
    ('[{"id":1}] x', [(None, None, None)], "not_json"),
    ("", [], None),
    ("   ", [], None),
    ("[1,2]", [(None, None, None)], "not_json"),
    ("[]", [], None),
    ('{"id":1},2] x', [(None, None, None)], "not_json"),
    ('{"id":1},{"id":2}', [(None, None, None)], "not_json"),
    ('[{"id":1},null]', [(None, None, None)], "not_json"),
    ('{"id":1,"id":2}', [(2, None, None)], None),
    ("null", [(None, None, None)], "not_json"),
]


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.jsonl", i + 1, t, None) for i, t in enumerate(texts)],
        "file_name string, line_no bigint, line string, landed_at timestamp",
    )


def test_order_lines_read_like_a_declared_schema_json_read(spark):
    parsed = J.parse_lines(_lines(spark, [c[0] for c in CASES]), ORDER_SCHEMA, check_fields=True)
    by_line = {r.line_no: r for r in parsed.collect()}
    problems = {r.line_no: r.problem for r in J.problems(parsed).collect()}
    for i, (_, want, problem) in enumerate(CASES, start=1):
        assert [tuple(x) for x in by_line[i].records] == want, CASES[i - 1][0]
        assert problems.get(i) == problem, CASES[i - 1][0]


def test_client_names_keep_escapes_spaces_and_case(spark):
    texts = [
        '{"id":1,"name":"Jo\\u00e3o \\"J\\""}',
        '{"id":2,"name":"  ANA  "}',
        '{"id":3,"name":""}',
        '{"name":"Sem Id"}',
        '{"id":"4","name":"Quoted"}',
    ]
    got = [tuple(r) for r in J.scan(_lines(spark, texts), CLIENT_SCHEMA).collect()]
    assert got == [(1, 'João "J"'), (2, "  ANA  "), (3, ""), (None, "Sem Id"), (None, "Quoted")]


def test_ingest_law_and_file_summary(spark):
    texts = [c[0] for c in CASES]
    parsed = J.parse_lines(_lines(spark, texts), ORDER_SCHEMA, check_fields=True)
    scanned = J.records(parsed, ORDER_SCHEMA).count()
    loaded = J.loadable(parsed, ORDER_SCHEMA).count()
    held = J.quarantine(parsed).count()
    assert loaded + held == scanned
    summary = J.file_summary(parsed).first()
    assert (summary.lines, summary.empty_lines, summary.records) == (len(texts), 2, scanned)
    assert (summary.not_json_lines, summary.bad_field_lines) == (13, 3)


def test_paths_without_a_valid_date_give_a_null_business_day(spark):
    from tallyguard.sources.json_lines import delivery_timeliness

    lines = spark.createDataFrame(
        [("inbox/2026-01-05/a.jsonl", 1, "{}", None), ("inbox/undated/b.jsonl", 1, "{}", None),
         ("inbox/2026-13-45/c-resent.jsonl", 1, "{}", None)],
        "file_name string, line_no bigint, line string, landed_at timestamp",
    )
    got = {r.file_name: (str(r.business_day), r.resent) for r in delivery_timeliness(lines).collect()}
    assert got == {
        "inbox/2026-01-05/a.jsonl": ("2026-01-05", False),
        "inbox/undated/b.jsonl": ("None", False),
        "inbox/2026-13-45/c-resent.jsonl": ("None", True),
    }


REPAIRS = [
    ('{"id":1,"client_id":2,"value":"12,30"}', (1, 2, "12.30", True)),
    ('{"id":1,"client_id":2,"value":"1.234,56"}', (1, 2, "1234.56", True)),
    ('{"id":1,"client_id":2,"value":"-0,5"}', (1, 2, "-0.50", True)),
    ('{"id":1,"client_id":2,"value":"1,234.56"}', (1, 2, "1234.56", False)),
    ('{"id":1,"client_id":2,"value":"1,234,567"}', (1, 2, "1234567.00", False)),
    ('{"id":1,"client_id":2,"value":"1,005"}', (1, 2, "1.01", True)),
    ('{"id":1,"client_id":2,"value":",5"}', (1, 2, "0.50", True)),
    ('{"id":1,"client_id":2,"value":"a,b"}', (1, 2, None, False)),
    ('{"id":1,"client_id":2,"value":"200000000,00"}', (1, 2, None, False)),
    ('{"id":"7","client_id":"-8","value":1.005}', (7, -8, "1.01", True)),
    ('{"id":"7 ","client_id":"8.0","value":1e2}', (None, None, "100.00", False)),
    ('{"id":7.0,"client_id":true,"value":null}', (None, None, None, False)),
    ('{"id":"99999999999999999999","client_id":2}', (None, 2, None, False)),
    ('{"ID":1,"Client_Id":2,"VALUE":2.5}', (1, 2, "2.50", True)),
    ('{"ID":1,"Id":3,"client_id":2}', (1, 2, None, True)),
    ('{"ID":1,"id":3,"client_id":2}', (3, 2, None, False)),
    ('{"ID":1,"id":null,"client_id":2}', (None, 2, None, False)),
]


def test_formatting_slips_are_repaired(spark):
    texts = [text for text, _ in REPAIRS]
    lines = _lines(spark, [*texts, "[" + ",".join(texts[:2]) + "]", "not json", "", "[]"])
    rows = sorted(J.repaired_orders(lines).collect(), key=lambda r: (r.line_no, r.value))
    got = [(r.id, r.client_id, r.value and str(r.value), r.repaired) for r in rows]
    assert got == [want for _, want in [*REPAIRS, *REPAIRS[:2]]]
    assert len(got) == J.loadable(J.parse_lines(lines, ORDER_SCHEMA), ORDER_SCHEMA).count()
