"""Jobs that publish tables: the five reports, the accepted/quarantine split
and the typed load of delivered files.

Each job writes its tables under ``out_dir`` and returns a small DataFrame
describing what it wrote, read from the written tables themselves.  Shared
intermediates (the per-id audit, the client totals, the statistics row) are
written once and read back, which computes them once for all consumers and
cuts the lineage, so a lost executor costs a re-read rather than a recompute
of the whole audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyguard.operators import audit as A
from tallyguard.operators import distribution as D
from tallyguard.operators import totals as TT
from tallyguard.schemas import MONEY_TOTAL_TYPE
from tallyguard.sources import json_lines as J
from tallyguard.sources.sinks import read_back, write_and_reload, write_tables

FIVE_REPORTS = (
    "quality_report",
    "client_totals",
    "total_statistics_exact",
    "clients_above_mean",
    "clients_in_percentile_band",
)


def _row_counts(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def five_reports(orders: DataFrame, clients: DataFrame, out_dir: str) -> DataFrame:
    """Compute and write the five reports once; return (report, row_count) per report."""
    return _row_counts(write_five_reports(A.id_summary(orders, clients), clients, out_dir), "report")


def write_five_reports(audit: DataFrame, clients: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the five reports from the per-id audit of the orders; return them as written.

    1. quality_report: every rejected order id with its reasons.
    2. client_totals: per client record, accepted-order count and total.
    3. total_statistics_exact: mean, median, P10 and P90 of the totals.
    4. clients_above_mean and 5. clients_in_percentile_band: the segments.

    Tables are written unsorted; ``sort_report``, ``sort_totals`` and
    ``sort_segment`` give their presentation order when read.
    """
    summary = write_and_reload(audit, f"{out_dir}/audit_by_id")
    totals = TT.client_totals(A.valid_orders(summary), clients)
    write_tables({"quality_report": A.quality_report(summary), "client_totals": totals}, out_dir)
    totals = read_back(audit.sparkSession, f"{out_dir}/client_totals", totals.schema)
    stats = write_and_reload(
        D.total_statistics_exact(totals), f"{out_dir}/total_statistics_exact"
    )
    write_tables(
        {"clients_above_mean": D.above_mean(totals, stats), "clients_in_percentile_band": D.in_band(totals, stats)},
        out_dir,
    )
    return {name: audit.sparkSession.read.parquet(f"{out_dir}/{name}") for name in FIVE_REPORTS}


def report_sums(reports: dict[str, DataFrame]) -> DataFrame:
    """Per written report its row_count and value_sum, the sum of total_value where it has one."""
    def summed(name: str, report: DataFrame) -> DataFrame:
        total = F.sum("total_value") if "total_value" in report.columns else F.lit(None)
        return report.agg(F.count("*").alias("row_count"), total.cast(MONEY_TOTAL_TYPE).alias("value_sum")).select(
            F.lit(name).alias("report"), "row_count", "value_sum"
        )

    return reduce(DataFrame.unionByName, [summed(*item) for item in reports.items()])


def split_accepted_and_rejected(
    orders: DataFrame, clients: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted orders and the rejected rows (with their reasons) as two tables.

    The per-id audit is computed once, stored, and feeds both writes.
    Returns both tables as written.
    """
    summary = write_and_reload(A.id_summary(orders, clients), f"{out_dir}/audit_by_id")
    valid = write_and_reload(A.valid_orders(summary), f"{out_dir}/valid_orders")
    rejected = write_and_reload(
        A.rejected_order_rows(orders, A.quality_report(summary)), f"{out_dir}/rejected_order_rows"
    )
    return valid, rejected


def valid_orders_with_quarantine(orders: DataFrame, clients: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted orders and rejected rows; return (target, row_count, value_sum) per table."""
    valid, rejected = split_accepted_and_rejected(orders, clients, out_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("value_sum")).select(
            F.lit(name).alias("target"), "row_count", "value_sum"
        )
        for name, df in (("valid_orders", valid), ("rejected_order_rows", rejected))
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_lines(lines: DataFrame, schema: T.StructType, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load delivered lines into a typed table and a quarantine of non-JSON lines.

    Lines are read and parsed once: the typed records (with file_name and
    line_no) and the quarantined lines are written in one pass as the two
    ``kind`` partitions of ``out_dir``.  Returns (records, quarantine).
    """
    J.outcomes(J.parse_lines(lines, schema), schema).write.partitionBy("kind").parquet(out_dir)
    stored = lines.sparkSession.read.parquet(out_dir)
    return (
        J.outcome_table(stored, J.OUTCOME_RECORDS, schema),
        J.outcome_table(stored, J.OUTCOME_QUARANTINE, schema),
    )
