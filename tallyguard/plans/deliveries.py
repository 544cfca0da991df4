"""Reports over the raw deliveries ``order_json`` and ``client_json``.

The delivered lines are read with the declared order and client schemas
(see ``tallyguard.sources.json_lines``) and then go through the same audit,
totals and statistics as the typed tables.  Every record counts, including
the all-null record of a line that is not JSON and the records of a file that
was delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators import audit as A
from tallyguard.operators import deliveries as O
from tallyguard.operators import distribution as D
from tallyguard.operators import totals as T
from tallyguard.plans import jobs
from tallyguard.schemas import CLIENT_SCHEMA, ORDER_SCHEMA
from tallyguard.sources import json_lines as J
from tallyguard.sources.json_files import read_files
from tallyguard.sources.sinks import write_and_reload
from tallyguard.sources.tables import read_lines
from tallyguard.workspace import new_run_dir


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, "order_json")


def client_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, "client_json")


def delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return J.scan(order_lines(spark, folder), ORDER_SCHEMA)


def delivered_clients(spark: SparkSession, folder: str) -> DataFrame:
    return J.scan(client_lines(spark, folder), CLIENT_SCHEMA)


def _inputs(spark, folder):
    return delivered_orders(spark, folder), delivered_clients(spark, folder)


def json_scan_orders(spark, folder):
    """Delivered order lines read as typed orders with the declared schema."""
    return delivered_orders(spark, folder)


def json_scan_clients(spark, folder):
    """Delivered client lines read as typed clients with the declared schema."""
    return delivered_clients(spark, folder)


def order_json_rejects(spark, folder):
    """Order lines that did not read cleanly (not JSON, or a field that could not be read), for the sender."""
    return J.problems(
        J.parse_lines(order_lines(spark, folder), ORDER_SCHEMA, check_fields=True)
    )


def client_json_rejects(spark, folder):
    """Client lines that did not read cleanly."""
    return J.problems(
        J.parse_lines(client_lines(spark, folder), CLIENT_SCHEMA, check_fields=True)
    )


def file_load_summary(spark, folder):
    """Per delivered order file: arrival, line counts and how the lines read, to watch the inbox."""
    return J.file_summary(
        J.parse_lines(order_lines(spark, folder), ORDER_SCHEMA, check_fields=True)
    )


def order_json_ingest(spark, folder):
    """Load the order files as typed records with their source line; quarantine non-JSON lines."""
    typed, _ = jobs.ingest_lines(
        order_lines(spark, folder), ORDER_SCHEMA, new_run_dir(spark, "order_json_ingest")
    )
    return typed


def client_json_ingest(spark, folder):
    """Load the client files as typed records with their source line; quarantine non-JSON lines."""
    typed, _ = jobs.ingest_lines(
        client_lines(spark, folder), CLIENT_SCHEMA, new_run_dir(spark, "client_json_ingest")
    )
    return typed


def repaired_order_load(spark, folder):
    """The order files as a typed table in which the senders' usual formatting slips are repaired."""
    return write_and_reload(
        J.repaired_orders(order_lines(spark, folder)), new_run_dir(spark, "repaired_order_load")
    )


def quality_report_from_json(spark, folder):
    """Report 1 from the raw files; written as a table."""
    report = A.quality_report(A.id_summary(*_inputs(spark, folder)))
    out = new_run_dir(spark, "quality_report_from_json")
    return A.sort_report(write_and_reload(report, out))


def valid_orders_from_json(spark, folder):
    """The accepted orders of the raw files."""
    return A.valid_orders(A.id_summary(*_inputs(spark, folder)))


def client_totals_from_json(spark, folder):
    """Report 2 from the raw files; writes the accepted orders and the totals as tables."""
    orders, clients = _inputs(spark, folder)
    out = new_run_dir(spark, "client_totals_from_json")
    valid = write_and_reload(A.valid_orders(A.id_summary(orders, clients)), f"{out}/valid_orders")
    totals = T.client_totals(valid, clients)
    return T.sort_totals(write_and_reload(totals, f"{out}/client_totals"))


def statistics_from_json(spark, folder):
    """Report 3 (exact) from the raw files."""
    orders, clients = _inputs(spark, folder)
    totals = T.client_totals(A.valid_orders(A.id_summary(orders, clients)), clients)
    return D.total_statistics_exact(write_and_reload(totals, new_run_dir(spark, "statistics_from_json")))


def five_reports_from_json(spark, folder):
    """The whole job from the raw files: write the five reports; returns rows written per report."""
    orders, clients = _inputs(spark, folder)
    return jobs.five_reports(orders, clients, new_run_dir(spark, "five_reports_from_json"))


def five_reports_from_files(spark: SparkSession, client_path: str, order_path: str, out_dir: str) -> DataFrame:
    """Write the five reports of the JSON Lines files below two paths; return what was written.

    One row per report: report, row_count and value_sum (the sum of its client
    totals, null where it has none).  If a path is missing or any step fails,
    the run ends with that error.
    """
    clients = J.scan(read_files(spark, client_path), CLIENT_SCHEMA)
    orders = J.scan(read_files(spark, order_path), ORDER_SCHEMA)
    return jobs.report_sums(jobs.write_five_reports(A.id_summary(orders, clients), clients, out_dir))


def delivery_timeliness(spark, folder):
    """Per delivered order file: business day, arrival, days late and re-sent flag."""
    return J.delivery_timeliness(order_lines(spark, folder))


def daily_delivery_quality(spark, folder):
    """Per business day of the order files: files, lines, records, accepted and rejected
    records, and accepted money, to see which days' deliveries were dirty.

    A record is accepted when it is a row of the accepted orders of all files
    together (an accepted id has exactly one record, so it counts once).
    """
    lines = order_lines(spark, folder)
    # The records feed both the audit and the per-day counts: store them once.
    sourced = write_and_reload(
        J.records(J.parse_lines(lines, ORDER_SCHEMA), ORDER_SCHEMA, keep_source=True),
        new_run_dir(spark, "daily_delivery_quality"),
    )
    orders = sourced.select("id", "client_id", "value")
    valid = A.valid_orders(A.id_summary(orders, delivered_clients(spark, folder)))
    return J.daily_quality(lines, sourced, valid)


def accepted_money_by_arrival_day(spark, folder):
    """Accepted order money per business day and day of arrival, to see how late
    deliveries shift the daily figures."""
    lines = order_lines(spark, folder)
    # The records feed both the audit and the attribution: store them once.
    sourced = write_and_reload(
        J.records(J.parse_lines(lines, ORDER_SCHEMA), ORDER_SCHEMA, keep_source=True),
        new_run_dir(spark, "accepted_money_by_arrival_day"),
    )
    orders = sourced.select("id", "client_id", "value")
    valid = A.valid_orders(A.id_summary(orders, delivered_clients(spark, folder)))
    return J.accepted_money_by_arrival(lines, sourced, valid)


def _sourced_orders(spark, folder, job):
    # Audit and attribution both read the records with their files: store them once.
    parsed = J.parse_lines(order_lines(spark, folder), ORDER_SCHEMA)
    return write_and_reload(J.records(parsed, ORDER_SCHEMA, keep_source=True), new_run_dir(spark, job))


def client_daily_totals(spark, folder):
    """Accepted orders and money per client id and business day, for trend reports."""
    sourced = _sourced_orders(spark, folder, "client_daily_totals")
    valid = A.valid_orders(A.id_summary(sourced.select("id", "client_id", "value"), delivered_clients(spark, folder)))
    return J.daily_totals(sourced, valid)


def client_name_history(spark, folder):
    """Every client's names with the time each was valid, so that a report can show the name of its time."""
    parsed = J.parse_lines(client_lines(spark, folder), CLIENT_SCHEMA)
    records = parsed.select("file_name", "line_no", "landed_at", F.posexplode("records").alias("place", "r")).select(
        "file_name", "line_no", "landed_at", "place", "r.id", "r.name"
    )
    return write_and_reload(O.name_history(records), new_run_dir(spark, "client_name_history"))


def resent_file_impact(spark, folder):
    """Per re-sent order file, the accepted orders and money that its second copy turned into rejects.

    The lost order ids are written as a table, with file and value.
    """
    sourced = _sourced_orders(spark, folder, "resent_file_impact")
    lost = O.lost_to_resends(sourced, delivered_clients(spark, folder))
    return O.resent_file_impact(
        order_lines(spark, folder), write_and_reload(lost, new_run_dir(spark, "orders_lost_to_resends"))
    )
