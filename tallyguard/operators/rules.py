"""The seven order rules, each evaluated on its own.

Row rules look at one order row, group rules at all rows of one order id, and
the reference rule looks the client up in the client records.  Each function
returns findings ``(id, reason)``: one row per offending row for row rules,
one per offending group for group rules.  ``audit`` evaluates all seven in one
fused plan; these standalone forms keep every repeat, as a finding list must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.references import orphan_rows
from tallyguard.schemas import (
    CONFLICTING_CLIENT,
    NON_POSITIVE_VALUE,
    NULL_CLIENT,
    NULL_ID,
    NULL_VALUE,
    ORPHAN_CLIENT,
    REPEATED_PAIR,
)


def row_rule_predicates() -> dict[str, Column]:
    """Predicates of the rules that judge a single row."""
    value = F.col("value")
    return {
        NULL_ID: F.col("id").isNull(),
        NULL_CLIENT: F.col("client_id").isNull(),
        NULL_VALUE: value.isNull(),
        # A missing value is not non-positive.
        NON_POSITIVE_VALUE: value.isNotNull() & (value <= F.lit(0)),
    }


def _findings(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.col("id"), F.lit(label).alias("reason"))


def row_rule(orders: DataFrame, label: str) -> DataFrame:
    """Findings of one row rule: one row per offending order row."""
    return _findings(orders.where(row_rule_predicates()[label]), label)


def null_id(orders: DataFrame) -> DataFrame:
    return row_rule(orders, NULL_ID)


def null_client(orders: DataFrame) -> DataFrame:
    return row_rule(orders, NULL_CLIENT)


def null_value(orders: DataFrame) -> DataFrame:
    return row_rule(orders, NULL_VALUE)


def non_positive_value(orders: DataFrame) -> DataFrame:
    return row_rule(orders, NON_POSITIVE_VALUE)


def conflicting_client(orders: DataFrame) -> DataFrame:
    """Order ids seen under two or more distinct non-null clients, once each.

    Two distinct non-null clients exist exactly when the smallest and largest
    differ, so a bounded min/max aggregate replaces a distinct count.
    """
    per_id = (
        orders.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("client_id").alias("lo"), F.max("client_id").alias("hi"))
    )
    return _findings(per_id.where(F.col("lo") < F.col("hi")), CONFLICTING_CLIENT)


def repeated_pair(orders: DataFrame) -> DataFrame:
    """One finding per (id, client_id) group of two or more rows; null clients group together."""
    pairs = (
        orders.where(F.col("id").isNotNull())
        .groupBy("id", "client_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _findings(pairs.where(F.col("rows") > 1), REPEATED_PAIR)


def orphan_client(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """One finding per order row whose non-null client matches no client record."""
    return _findings(orphan_rows(orders, clients), ORPHAN_CLIENT)


def orphans_including_null(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Variant in which a missing client also counts as an orphan."""
    missing = orders.where(F.col("client_id").isNull())
    return _findings(missing, ORPHAN_CLIENT).unionByName(orphan_client(orders, clients))
