"""Audit orders with a list of rules that the caller chooses.

A rule is a value: a label and two SQL conditions over groups of order rows.
``ORDER_RULES`` holds the seven usual ones.  Leave some out, or add rules about
single rows with ``row_rule``:

    rules = [r for r in ORDER_RULES if r.label != "non_positive_value"]
    rules.append(row_rule("large_value", "value > 5000"))
    audited_rows(orders, clients, rules)

Whatever the list holds, it becomes one aggregate over one scan of the orders:
first per (order id, client id), then per order id.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.reasons import reasons_text
from tallyguard.operators.audit import check_pairs, rows_with_reasons
from tallyguard.schemas import (
    CONFLICTING_CLIENT,
    NON_POSITIVE_VALUE,
    NULL_CLIENT,
    NULL_ID,
    NULL_VALUE,
    ORPHAN_CLIENT,
    REPEATED_PAIR,
)


@dataclass(frozen=True)
class Rule:
    """Finds order ids.  All null ids count as one.

    ``in_pair`` is an aggregate over the rows of one (id, client_id) pair, which
    can use all columns of the orders.  ``in_id`` is an aggregate over the pairs
    of one id: it can use client_id, ``known`` (true, or null if no client
    record has this client_id) and ``found``, the result of ``in_pair``.
    """

    label: str
    in_pair: str = "false"
    in_id: str = "bool_or(found)"


def row_rule(label: str, condition: str) -> Rule:
    """Finds the ids with a row for which the SQL ``condition`` is true; null is not."""
    return Rule(label, in_pair=f"bool_or({condition})")


ORDER_RULES = (
    row_rule(NULL_ID, "id IS NULL"),
    row_rule(NULL_CLIENT, "client_id IS NULL"),
    row_rule(NULL_VALUE, "value IS NULL"),
    row_rule(NON_POSITIVE_VALUE, "value <= 0"),
    Rule(CONFLICTING_CLIENT, in_id="id IS NOT NULL AND count(client_id) > 1"),
    Rule(REPEATED_PAIR, in_pair="id IS NOT NULL AND count(*) > 1"),
    Rule(ORPHAN_CLIENT, in_id="bool_or(client_id IS NOT NULL AND known IS NULL)"),
)


def found_reasons(orders: DataFrame, clients: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Each order id that a rule finds, with the labels in text order, joined by ``'; '``."""
    rules = {f"_rule{i}": rule for i, rule in enumerate(rules)}
    labels = [rule.label for rule in rules.values()]
    if len(set(labels)) < len(labels):
        raise ValueError(f"two rules share a label: {sorted(labels)}")
    # Constants are no aggregates, so the row count is always one of the results.
    pairs = orders.groupBy("id", "client_id").agg(
        F.count("*").alias("_rows"), *[F.expr(rule.in_pair).alias(name) for name, rule in rules.items()]
    )
    found = F.struct(*[F.col(name) for name in rules]) if rules else F.lit(None)
    per_id = (
        check_pairs(pairs, clients)
        .select("id", "client_id", "known", found.alias("_found"))
        .groupBy("id")
        .agg(F.count("*").alias("_pairs"), *[
            F.expr(rule.in_id.replace("found", f"_found.{name}")).alias(name) for name, rule in rules.items()
        ])
    )
    flags = {rule.label: F.col(name) for name, rule in rules.items()}
    return per_id.select("id", reasons_text(flags).alias("reasons")).where("reasons <> ''")


def audited_rows(orders: DataFrame, clients: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Every order row with ``accepted`` and the ``reasons`` found for its id (null if accepted)."""
    return rows_with_reasons(orders, found_reasons(orders, clients, rules), "left").select(
        "id", "client_id", "value", F.col("reasons").isNull().alias("accepted"), "reasons"
    )
