"""The fused order audit: all seven rules in one plan, one row per order id.

Evaluating the rules one by one scans the orders seven times and shuffles them
three times.  Here the orders are scanned once and shuffled in three
pre-aggregated steps, none of which lets a hot key (the null id, a busy
client, a repeated id) pile its rows into one task:

1. ``pair_summary`` groups rows by (id, client_id).  The partial aggregate
   combines equal pairs inside each input task before the shuffle.
2. The pairs meet the distinct client ids in one left join.  Pairs with a
   null client carry a key spread by their order id and a flag that no
   client key has, so they never match and do not land together in the one
   partition a null key would hash to.  Adaptive execution broadcasts the
   client keys when their measured size allows and splits a busy client's
   partition when it is skewed.
3. ``id_summary`` groups the pairs by id and derives every rule's flag from
   bounded aggregates (counts, min/max, boolean or).

An id with exactly one row carries that row's client and value in its
summary, so the accepted orders come straight out of step 3 without joining
back to the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.reasons import REASON_SEPARATOR, reasons_text
from tallyguard.functions.rows import repeat_rows
from tallyguard.operators.references import known_client_ids
from tallyguard.schemas import (
    CONFLICTING_CLIENT,
    NON_POSITIVE_VALUE,
    NULL_CLIENT,
    NULL_ID,
    NULL_VALUE,
    ORPHAN_CLIENT,
    REPEATED_PAIR,
    RULE_LABELS,
)


def pair_summary(orders: DataFrame) -> DataFrame:
    """Rows per (id, client_id), with their null and non-positive value counts."""
    return orders.groupBy("id", "client_id").agg(*pair_aggregates())


def pair_aggregates() -> list[Column]:
    """What the audit keeps of the rows of an (id, client_id) pair."""
    value = F.col("value")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_value_rows"),
        F.count_if(value <= F.lit(0)).alias("non_positive_rows"),
        F.max(value).alias("max_value"),
    ]


NULL_KEY_SPREAD = 1024
FINDINGS = "findings"


def _with_known_flag(pairs: DataFrame, clients: DataFrame) -> DataFrame:
    # One left join on (client key, client is null).  A pair without a client
    # gets a spread key derived from its order id and can never match, since
    # every client key has the flag false; so those pairs neither meet the
    # client table nor pile into the one partition a null key hashes to.
    keys = known_client_ids(clients).select(
        F.col("client_id").alias("_key"), F.lit(False).alias("_no_client"), F.lit(True).alias("known")
    )
    no_client = F.col("client_id").isNull()
    spread = F.pmod(F.xxhash64("id"), F.lit(NULL_KEY_SPREAD))
    keyed = pairs.withColumn("_key", F.coalesce(F.col("client_id"), spread)).withColumn(
        "_no_client", no_client
    )
    return keyed.join(keys, ["_key", "_no_client"], "left").drop("_key", "_no_client")


def id_summary(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per distinct order id (all null ids together) with one flag per rule.

    Columns: ``id``, ``rows``, ``client_id`` and ``value`` (the row's own when
    ``rows`` is 1), and a boolean column named after each rule label.
    """
    return id_summary_from_pairs(_with_known_flag(pair_summary(orders), clients))


def counted_summary_from_pairs(pairs: DataFrame) -> DataFrame:
    """The per-id audit of a checked pair summary, with the number of findings of each rule.

    Beside the columns of ``id_summary`` it has ``findings``, a struct with a
    count named after each rule label.
    """
    client, rows = F.col("client_id"), F.col("rows")
    unknown = client.isNotNull() & F.col("known").isNull()
    per_id = pairs.groupBy("id").agg(
        F.sum("rows").alias("rows"),
        F.count_if(rows > 1).alias("repeated_pairs"),
        F.min(client).alias("client_id"),
        F.max(client).alias("max_client_id"),
        F.sum(F.when(client.isNull(), rows)).alias("null_client_rows"),
        F.sum("null_value_rows").alias("null_value_rows"),
        F.sum("non_positive_rows").alias("non_positive_rows"),
        F.sum(F.when(unknown, rows)).alias("orphan_rows"),
        F.max("max_value").alias("value"),
    )
    has_id = F.col("id").isNotNull()
    counts = {
        NULL_ID: F.when(~has_id, rows),
        NULL_CLIENT: F.col("null_client_rows"),
        NULL_VALUE: F.col("null_value_rows"),
        NON_POSITIVE_VALUE: F.col("non_positive_rows"),
        CONFLICTING_CLIENT: F.when(has_id & (F.col("client_id") < F.col("max_client_id")), F.lit(1)),
        REPEATED_PAIR: F.when(has_id, F.col("repeated_pairs")),
        ORPHAN_CLIENT: F.col("orphan_rows"),
    }
    counts = {label: F.coalesce(counts[label].cast("bigint"), F.lit(0)) for label in RULE_LABELS}
    findings = F.struct(*[n.alias(label) for label, n in counts.items()]).alias(FINDINGS)
    flags = [(n > 0).alias(label) for label, n in counts.items()]
    return per_id.select("id", "rows", "client_id", "value", *flags, findings)


def rule_label_rows(spark) -> DataFrame:
    """One ``reason`` row per rule label, for reports that list every rule."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(label) for label in RULE_LABELS])).alias("reason")
    )


def any_flag() -> Column:
    cond = F.lit(False)
    for label in RULE_LABELS:
        cond = cond | F.col(label)
    return cond


def quality_flags_wide(summary: DataFrame) -> DataFrame:
    """One row per order id with a flag per rule."""
    return summary.select("id", *RULE_LABELS)


def quality_report(summary: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Every order id that breaks a rule, with its sorted, distinct reasons.

    ``labels`` optionally renames rules in the reasons text (for example into
    another language).  Unsorted; ``sort_report`` gives the presentation
    order.
    """
    return summary.where(any_flag()).select("id", reasons_text(labels=labels).alias("reasons"))


def sort_report(report: DataFrame) -> DataFrame:
    """Order ids ascending, the null-id row last."""
    return report.orderBy(F.asc_nulls_last("id"))


def valid_orders(summary: DataFrame) -> DataFrame:
    """Order rows that pass every rule: a non-null id with one row and no flag."""
    return summary.where(F.col("id").isNotNull() & ~any_flag()).select(
        "id", "client_id", "value"
    )


def id_disposition(summary: DataFrame) -> DataFrame:
    """For every non-null order id: accepted or rejected, and its row count."""
    return summary.where(F.col("id").isNotNull()).select(
        "id",
        F.when(any_flag(), F.lit("rejected")).otherwise(F.lit("valid")).alias("status"),
        F.col("rows").alias("row_count"),
    )


def rejected_order_rows(orders: DataFrame, report: DataFrame) -> DataFrame:
    """Every order row that was not accepted, with the reasons of its id.

    A row is rejected exactly when its id is in the report (null ids always are).
    """
    return rows_with_reasons(orders, report, "inner")


def rows_with_reasons(orders: DataFrame, report: DataFrame, how: str) -> DataFrame:
    """Order rows joined (``how``: inner or left) with the reasons that a report has for their id.

    One join on (id key, id is null): rows with a null id get a spread key, and
    the single null-id report row is repeated once per spread value (a fixed
    ``NULL_KEY_SPREAD`` rows), so null-id rows find their reasons without
    crowding into one partition.  The spread is a hash of the row, so that a
    task that is run again deals its rows as before; where many rows are
    identical, adaptive execution splits their partition.
    """
    no_id = F.col("id").isNull()
    spread = F.pmod(F.xxhash64("client_id", "value"), F.lit(NULL_KEY_SPREAD))
    rows = orders.withColumn("_key", F.coalesce(F.col("id"), spread)).withColumn("_no_id", no_id)
    spread_keys = F.when(
        no_id, F.sequence(F.lit(0), F.lit(NULL_KEY_SPREAD - 1)).cast("array<bigint>")
    ).otherwise(F.array(F.col("id")))
    reasons = report.select(
        F.explode(spread_keys).alias("_key"), no_id.alias("_no_id"), "reasons"
    )
    return rows.join(reasons, ["_key", "_no_id"], how).select("id", "client_id", "value", "reasons")


def known_pairs(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """The pair summary with each pair's client checked against the client records."""
    return check_pairs(pair_summary(orders), clients)


def check_pairs(pairs: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``known`` (true, or null for an unknown or missing client) to a pair summary."""
    return _with_known_flag(pairs, clients)


def id_summary_from_pairs(pairs: DataFrame) -> DataFrame:
    """The per-id audit of an already checked pair summary (see ``known_pairs``)."""
    return counted_summary_from_pairs(pairs).drop(FINDINGS)


def findings_from_pairs(pairs: DataFrame) -> DataFrame:
    """The findings of all rules from checked pairs: (id, reason, n), n equal findings in one row.

    Row rules find rows, the conflicting rule each id once and the repeated-pair
    rule each repeated pair once.
    """
    has_id = F.col("id").isNotNull()
    client = F.col("client_id")
    counts = {
        NULL_ID: F.when(~has_id, F.col("rows")),
        NULL_CLIENT: F.when(client.isNull(), F.col("rows")),
        NULL_VALUE: F.col("null_value_rows"),
        NON_POSITIVE_VALUE: F.col("non_positive_rows"),
        REPEATED_PAIR: F.when(has_id & (F.col("rows") > 1), F.lit(1)),
        ORPHAN_CLIENT: F.when(client.isNotNull() & F.col("known").isNull(), F.col("rows")),
    }
    found = F.array(*[
        F.struct(F.lit(label).alias("reason"), n.cast("bigint").alias("n")) for label, n in counts.items()
    ])
    conflicting = (
        pairs.where(has_id & client.isNotNull())
        .groupBy("id")
        .agg(F.min(client).alias("lo"), F.max(client).alias("hi"))
        .where(F.col("lo") < F.col("hi"))
        .select("id", F.lit(CONFLICTING_CLIENT).alias("reason"), F.lit(1).cast("bigint").alias("n"))
    )
    return pairs.select("id", F.inline(found)).where("n > 0").unionByName(conflicting)


def violations_from_pairs(pairs: DataFrame) -> DataFrame:
    """Every finding of the seven rules as a row of its own (id, reason), from checked pairs."""
    return repeat_rows(findings_from_pairs(pairs), "n")


def rule_counts_from_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule: findings, distinct non-null ids and null-id findings, from checked pairs.

    ``labels`` holds one ``reason`` row per rule so that a rule that never fires
    still reports zeros.
    """
    counts = findings_from_pairs(pairs).groupBy("reason").agg(
        F.sum("n").alias("findings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_id_findings"),
    )
    return rule_summary_counts(counts, labels)


def rule_counts_from_summary(summary: DataFrame) -> DataFrame:
    """The same counts from a per-id audit with its ``findings``; as it has each id once, nothing is shuffled."""
    has_id = F.col("id").isNotNull()
    totals = []
    for label in RULE_LABELS:
        n = F.col(FINDINGS)[label]
        counts = {
            "findings": F.sum(n),
            "distinct_ids": F.count_if(has_id & (n > 0)),
            "null_id_findings": F.sum(F.when(~has_id, n)),
        }
        columns = [F.coalesce(count, F.lit(0).cast("bigint")).alias(name) for name, count in counts.items()]
        totals.append(F.struct(F.lit(label).alias("reason"), *columns))
    return summary.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def rule_summary_counts(counts: DataFrame, labels: DataFrame) -> DataFrame:
    return labels.join(counts, "reason", "left").select(
        "reason",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("findings", "distinct_ids", "null_id_findings")],
    )


def rejected_money_by_reason(rejected: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule: the rejected order rows and money held back by it.

    ``rejected`` is ``rejected_order_rows``; a row counts once under each
    reason of its id, so a row with two reasons counts under both.
    ``labels`` lists every rule (one ``reason`` row each) so that
    rules that never fire show zeros.  Money is the exact sum of the non-null
    values, negative ones included.
    """
    per_reason = (
        rejected.select(F.explode(F.split("reasons", REASON_SEPARATOR)).alias("reason"), "value")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("value").alias("value_sum"))
    )
    return labels.join(per_reason, "reason", "left").select(
        "reason",
        F.coalesce("order_rows", F.lit(0).cast("bigint")).alias("order_rows"),
        F.coalesce("value_sum", F.lit(0).cast("decimal(20,2)")).alias("value_sum"),
    )
