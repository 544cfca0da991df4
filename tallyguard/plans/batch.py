"""Reports over the typed tables ``order_book`` and ``client_book``.

Each function reads the two tables from ``folder`` and returns a lazy
DataFrame; the reports that the job publishes are also written as tables to a
fresh run folder under the session's shared checkpoint folder, and the
returned DataFrame reads those written rows in presentation order.  Tables
are written unsorted (a stored table promises no row order), so each report
pays for one global sort, at presentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators import audit as A
from tallyguard.operators import distribution as D
from tallyguard.operators import duplicates as U
from tallyguard.operators import references as R
from tallyguard.operators import rules as Q
from tallyguard.operators import totals as T
from tallyguard.operators.rule_list import ORDER_RULES, audited_rows, row_rule
from tallyguard.plans import jobs
from tallyguard.schemas import NON_POSITIVE_VALUE
from tallyguard.sources.sinks import roundtrip, write_and_reload
from tallyguard.sources.tables import read_clients, read_orders
from tallyguard.workspace import new_run_dir


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, folder), read_clients(spark, folder)


def _valid(orders: DataFrame, clients: DataFrame) -> DataFrame:
    return A.valid_orders(A.id_summary(orders, clients))


def _totals(orders: DataFrame, clients: DataFrame) -> DataFrame:
    return T.client_totals(_valid(orders, clients), clients)


def _published(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    return write_and_reload(df, new_run_dir(spark, job))


# Single rules -----------------------------------------------------------------

def rule_null_id(spark, folder):
    """Every order row without an order id (one finding per row)."""
    return Q.null_id(read_orders(spark, folder))


def rule_null_client(spark, folder):
    """Every order row without a client reference (one finding per row)."""
    return Q.null_client(read_orders(spark, folder))


def rule_null_value(spark, folder):
    """Every order row without a value (one finding per row)."""
    return Q.null_value(read_orders(spark, folder))


def rule_non_positive_value(spark, folder):
    """Every order row whose value is zero or negative; a missing value does not count."""
    return Q.non_positive_value(read_orders(spark, folder))


def rule_conflicting_client(spark, folder):
    """Order ids seen under two or more different clients, once each."""
    return Q.conflicting_client(read_orders(spark, folder))


def rule_repeated_pair(spark, folder):
    """One finding per (order id, client) pair that occurs in more than one row."""
    return Q.repeated_pair(read_orders(spark, folder))


def rule_orphan_client(spark, folder):
    """Order rows whose client reference matches no client record; a missing client is not an orphan."""
    return Q.orphan_client(*_inputs(spark, folder))


def orphans_including_null(spark, folder):
    """The early orphan check, in which a missing client reference also counts as an orphan."""
    return Q.orphans_including_null(*_inputs(spark, folder))


def violations_long(spark, folder):
    """All findings of the seven rules in one list, one row per finding, repeats kept."""
    return A.violations_from_pairs(A.known_pairs(*_inputs(spark, folder)))


def rule_summary(spark, folder):
    """How often each rule fires: findings, distinct ids and null-id findings per rule."""
    return A.rule_counts_from_pairs(A.known_pairs(*_inputs(spark, folder)), A.rule_label_rows(spark))


# The audit ---------------------------------------------------------------------

def quality_report(spark, folder):
    """Report 1: every rejected order id with all its reasons in one text; written as a table."""
    report = A.quality_report(A.id_summary(*_inputs(spark, folder)))
    return A.sort_report(_published(report, spark, "quality_report"))


def quality_flags_wide(spark, folder):
    """One row per order id with a true/false column per rule, for filtering and dashboards."""
    return A.quality_flags_wide(A.id_summary(*_inputs(spark, folder)))


def id_disposition(spark, folder):
    """For every order id, whether it was accepted or rejected and how many rows it has."""
    return A.id_disposition(A.id_summary(*_inputs(spark, folder)))


def valid_orders(spark, folder):
    """The orders that pass every rule and may be used for money totals."""
    return _valid(*_inputs(spark, folder))


def rejected_order_rows(spark, folder):
    """Quarantine: every order row that was not accepted, with the reasons of its id.

    Writes the accepted orders and the rejected rows as two tables and
    returns the rejected rows as written.
    """
    _, rejected = jobs.split_accepted_and_rejected(
        *_inputs(spark, folder), new_run_dir(spark, "rejected_order_rows")
    )
    return rejected


def audit_with_chosen_rules(spark, folder):
    """Every order row with the verdict of another rule list: refunds are allowed, and orders
    above 5000.00 are held back for a check."""
    rules = [rule for rule in ORDER_RULES if rule.label != NON_POSITIVE_VALUE]
    return audited_rows(*_inputs(spark, folder), [*rules, row_rule("large_value", "value > 5000")])


def rejected_money_by_reason(spark, folder):
    """Per rule, the rejected order rows and money it holds back, all seven rules listed."""
    orders, clients = _inputs(spark, folder)
    rejected = A.rejected_order_rows(orders, A.quality_report(A.id_summary(orders, clients)))
    return A.rejected_money_by_reason(rejected, A.rule_label_rows(spark))


def filter_complete_positive(spark, folder):
    """Order rows with id, client and value present and a positive value."""
    return U.filter_complete_positive(read_orders(spark, folder))


def keep_singleton_ids(spark, folder):
    """Order rows whose id occurs exactly once in the whole table."""
    return U.keep_singleton_ids(read_orders(spark, folder))


def keep_known_clients(spark, folder):
    """Order rows whose client reference matches a client record."""
    return R.keep_known_clients(*_inputs(spark, folder))


def duplicate_id_counts(spark, folder):
    """Every order id that occurs in more than one row, with how often."""
    return U.duplicate_id_counts(read_orders(spark, folder))


def dedup_keep_one(spark, folder):
    """One row per order id: the highest value, then the lowest client."""
    return U.dedup_keep_one(read_orders(spark, folder))


def orphan_client_ids(spark, folder):
    """Unknown client references with the rows, order ids and money that hang on each."""
    return R.orphan_client_ids(*_inputs(spark, folder))


def client_key_report(spark, folder):
    """Client ids that are missing or listed more than once, which hide or inflate money."""
    return R.client_key_report(read_clients(spark, folder))


def client_name_variants(spark, folder):
    """How the names of each repeated client id vary, to clean the client records."""
    return R.client_name_variants(read_clients(spark, folder))


def orders_with_client_name(spark, folder):
    """Each order row with the name of every client record of its client."""
    return R.orders_with_client_name(*_inputs(spark, folder))


# Totals --------------------------------------------------------------------------

def totals_by_client_id(spark, folder):
    """Accepted-order count and exact total of each client id that has accepted orders."""
    return T.totals_by_client_id(_valid(*_inputs(spark, folder)))


def client_totals(spark, folder):
    """Report 2: per client record, accepted-order count and exact total; written as a table."""
    totals = _totals(*_inputs(spark, folder))
    return T.sort_totals(_published(totals, spark, "client_totals"))


def client_totals_by_id(spark, folder):
    """Per distinct client id, idle ones included: accepted-order count, total and number of records."""
    orders, clients = _inputs(spark, folder)
    return T.client_totals_by_id(_valid(orders, clients), clients)


def idle_clients(spark, folder):
    """Client records without any accepted order."""
    orders, clients = _inputs(spark, folder)
    return T.idle_clients(_valid(orders, clients), clients)


def total_overflow_clients(spark, folder):
    """Clients whose accepted total reaches one billion, too large for an 11-digit money type."""
    return T.total_overflow_clients(_valid(*_inputs(spark, folder)))


def client_rejection_counts(spark, folder):
    """Per client reference: order rows, accepted rows, rejected rows and whether the client is known."""
    orders, clients = _inputs(spark, folder)
    return T.client_rejection_counts(orders, _valid(orders, clients), clients)


def active_client_totals(spark, folder):
    """The early totals: deduplicated, otherwise unchecked orders per (client id, name) that has any."""
    orders, clients = _inputs(spark, folder)
    return T.active_client_totals(U.dedup_keep_one(orders), clients)


# Statistics and segments ---------------------------------------------------------

def total_statistics(spark, folder):
    """Report 3 with sketch-based percentiles: mean, median, P10 and P90 of the totals; written as a table."""
    stats = D.total_statistics_approx(_totals(*_inputs(spark, folder)))
    return _published(stats, spark, "total_statistics")


def total_statistics_exact(spark, folder):
    """Report 3 with exact percentiles: mean, median, P10 and P90 of the client totals."""
    return _totals_and_stats(spark, folder)[1]


def statistics_long(spark, folder):
    """The four statistics as (metric, value) rows for dashboards."""
    return D.statistics_long(_totals_and_stats(spark, folder)[1])


def _stored_totals(spark, folder):
    # Statistics and segments read the totals several times: store them once.
    return write_and_reload(_totals(*_inputs(spark, folder)), new_run_dir(spark, "client_totals"))


def _totals_and_stats(spark, folder):
    totals = _stored_totals(spark, folder)
    return totals, D.total_statistics_exact(totals)


def clients_above_mean(spark, folder):
    """Report 4: client records whose total is above the mean; written as a table."""
    segment = D.above_mean(*_totals_and_stats(spark, folder))
    return D.sort_segment(_published(segment, spark, "clients_above_mean"))


def clients_in_percentile_band(spark, folder):
    """Report 5: client records whose total lies between P10 and P90; written as a table."""
    segment = D.in_band(*_totals_and_stats(spark, folder))
    return D.sort_segment(_published(segment, spark, "clients_in_percentile_band"))


def clients_above_raw_mean(spark, folder):
    """The early report 4, compared with the unrounded mean."""
    return D.above_raw_mean(_stored_totals(spark, folder)).orderBy("total_value")


def approx_percentile_band(spark, folder):
    """Report 5 with sketch-based P10 and P90 as the band's ends."""
    totals = _stored_totals(spark, folder)
    return D.in_band(totals, D.total_statistics_approx(totals))


def segment_membership(spark, folder):
    """Every client record with its above-mean and in-band flags."""
    return D.segment_membership(*_totals_and_stats(spark, folder))


def top_clients(spark, folder):
    """The twenty client records with the highest totals, with their position."""
    return D.top_n(_totals(*_inputs(spark, folder)), 20)


def lowest_in_segment(spark, folder):
    """The ten lowest totals of each segment, to inspect the segments' lower edge."""
    totals, stats = _totals_and_stats(spark, folder)
    return D.lowest_n(D.above_mean(totals, stats), "above_mean", 10).unionByName(
        D.lowest_n(D.in_band(totals, stats), "in_band", 10)
    )


def report_sink_roundtrip(spark, folder):
    """Write client totals as Parquet and JSON Lines; return the JSON copy read back."""
    copies = roundtrip(_totals(*_inputs(spark, folder)), new_run_dir(spark, "report_sink_roundtrip"))
    return copies["json"]


# Publishing jobs -------------------------------------------------------------------

def five_reports(spark, folder):
    """The whole batch job: compute and write the five reports once; returns rows written per report."""
    return jobs.five_reports(*_inputs(spark, folder), new_run_dir(spark, "five_reports"))


def valid_orders_with_quarantine(spark, folder):
    """Write accepted orders and rejected rows as two tables; returns rows and money per table."""
    return jobs.valid_orders_with_quarantine(
        *_inputs(spark, folder), new_run_dir(spark, "valid_orders_with_quarantine")
    )


def prototype_report_run(spark, folder):
    """The early all-in-one job: keep one row per order id, total per client, print
    the four metrics and the ten lowest totals of the two segments.

    Totals are those of ``active_client_totals`` (deduplicated, otherwise
    unchecked orders); the segments use the unrounded mean and sketch-based
    P10 and P90, as the early job did.  One long table with a ``section``
    column: 'metric' rows carry (metric, value), segment rows a position and
    the client's figures.
    """
    orders, clients = _inputs(spark, folder)
    totals = write_and_reload(
        T.active_client_totals(U.dedup_keep_one(orders), clients)
        .select(*D.TOTAL_COLUMNS),
        new_run_dir(spark, "prototype_report_run"),
    )
    stats = D.total_statistics_approx(totals)
    metrics = D.statistics_long(stats).select(
        F.lit("metric").alias("section"), F.lit(None).cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("client_name"), F.lit(None).cast("bigint").alias("order_count"),
        F.lit(None).cast("decimal(20,2)").alias("total_value"), "metric", "value",
    )
    segments = D.lowest_n(D.above_raw_mean(totals), "above_mean", 10).unionByName(
        D.lowest_n(D.in_band(totals, stats), "in_band", 10)
    ).select(
        F.col("segment").alias("section"), "position", *D.TOTAL_COLUMNS,
        F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value"),
    )
    return metrics.unionByName(segments)
