"""Policies for repeated order ids: count them, reject them all, or keep one.

All three are plain grouped aggregates, so the partial aggregate combines a
hot id (the null id above all) inside each task before anything is shuffled,
and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_id_counts(orders: DataFrame) -> DataFrame:
    """Every id with two or more rows (null ids as one group) and its row count."""
    return (
        orders.groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select("id", F.lit("duplicate_id").alias("reason"), "occurrences")
    )


def keep_singleton_ids(orders: DataFrame) -> DataFrame:
    """Rows whose non-null id occurs exactly once in the whole table.

    With one row per id the group's max of each column is that row's value,
    so the rows come out of the count itself instead of a join back.
    """
    return (
        orders.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max("client_id").alias("client_id"),
            F.max("value").alias("value"),
        )
        .where(F.col("_rows") == 1)
        .select("id", "client_id", "value")
    )


def dedup_keep_one(orders: DataFrame) -> DataFrame:
    """One row per id (null ids as one group): highest value, then lowest client.

    Null values and null clients rank after every non-null one.  The survivor
    is the minimum of a sort key, a bounded aggregate, instead of a window
    that would hold a whole group in one task.
    """
    value, client = F.col("value"), F.col("client_id")
    key = F.struct(
        value.isNull().alias("k1"),
        (-value).alias("k2"),
        client.isNull().alias("k3"),
        client.alias("k4"),
        value.alias("value"),
        client.alias("client_id"),
    )
    return (
        orders.groupBy("id")
        .agg(F.min(key).alias("_keep"))
        .select("id", F.col("_keep.client_id").alias("client_id"), F.col("_keep.value").alias("value"))
    )


def filter_complete_positive(orders: DataFrame) -> DataFrame:
    """Rows with id, client and value all present and a value above zero."""
    return orders.where(
        F.col("id").isNotNull()
        & F.col("client_id").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("value") > F.lit(0))
    )
