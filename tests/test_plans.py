"""The plans the optimizer picks: one scan per table, no Python, filters pushed down."""

from tallyguard.operators import audit as A
from tallyguard.operators import duplicates as U
from tallyguard.sources.tables import read_clients, read_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_scans_each_table_once_and_stays_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    summary = A.id_summary(read_orders(spark, folder), read_clients(spark, folder))
    summary.collect()
    plan = _plan(summary).split("== Initial Plan ==")[0]
    assert plan.count("order_book.parquet") == 1
    assert plan.count("client_book.parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_rejected_rows_scan_orders_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    orders = read_orders(spark, folder)
    rejected = A.rejected_order_rows(orders, A.quality_report(A.id_summary(orders, read_clients(spark, folder))))
    rejected.collect()
    plan = _plan(rejected).split("== Initial Plan ==")[0]
    # One scan feeds the audit, one gives the rows themselves; the audit runs once.
    assert plan.count("order_book.parquet") == 2
    assert plan.count("client_book.parquet") == 1


def test_row_filter_reaches_the_scan(spark, data_root):
    df = U.filter_complete_positive(read_orders(spark, f"{data_root}/sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(client_id), IsNotNull(value)" in plan


def test_percentiles_read_stored_slices(spark, data_root):
    # Both steps must see the same slices, so neither may range-partition by itself.
    from tallyguard.operators import distribution as D

    values = spark.read.parquet(f"{data_root}/sf0.001/client_book.parquet").selectExpr(
        "cast(id % 1000 as decimal(20,2)) as total_value"
    )
    result = D.exact_percentiles(values, "total_value", {"a": 0.5, "b": 0.1})
    result.collect()
    plan = _plan(result).split("== Initial Plan ==")[0]
    assert "rangepartitioning" not in plan
    assert plan.count("FileScan parquet") == 2


def test_line_parsing_is_not_pushed_into_the_scan(spark, data_root):
    # Filters on parse results must stay above the parse, or every line would
    # be parsed twice (once in the scan's filter, once after it).
    from tallyguard.schemas import ORDER_SCHEMA
    from tallyguard.sources import json_lines as J
    from tallyguard.sources.tables import read_lines

    lines = read_lines(spark, f"{data_root}/sf0.001", "order_json")
    parsed = J.parse_lines(lines, ORDER_SCHEMA, check_fields=True)
    for df in (J.records(parsed, ORDER_SCHEMA), J.problems(parsed)):
        scan_lines = [line for line in _plan(df).splitlines() if "FileScan" in line]
        assert scan_lines and not any("from_json" in line for line in scan_lines)


def test_audit_gives_the_same_answer_without_broadcasts(spark, data_root):
    # On a large cluster the client keys are shuffled, not broadcast; the
    # spread keys of pairs without a client must still never match.
    folder = f"{data_root}/odd"
    orders, clients = read_orders(spark, folder), read_clients(spark, folder)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))

    expected = rows(A.quality_report(A.id_summary(orders, clients)))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        report = A.quality_report(A.id_summary(orders, clients))
        got = rows(report)
        plan = _plan(report).split("== Initial Plan ==")[0]
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == expected


def test_rejected_rows_are_the_same_without_broadcasts(spark, data_root):
    folder = f"{data_root}/odd"
    orders, clients = read_orders(spark, folder), read_clients(spark, folder)

    def rejected():
        report = A.quality_report(A.id_summary(orders, clients))
        return A.rejected_order_rows(orders, report)

    def counted(df):
        return sorted(
            (tuple(r) for r in df.groupBy("id", "reasons").count().collect()),
            key=lambda r: (r[0] is None, r[0] or 0, r[1]),
        )

    expected = counted(rejected())
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        got = counted(rejected())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
