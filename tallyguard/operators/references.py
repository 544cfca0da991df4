"""Checks of order rows against the client records.

Client ids can repeat in the client records, so every lookup goes through the
distinct set of non-null client ids and an order row is never multiplied.
Joins are left to the planner: adaptive execution broadcasts the key set when
its measured size is small and otherwise shuffles both sides by client id,
splitting a hot client's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_client_ids(clients: DataFrame) -> DataFrame:
    """Distinct non-null client ids, as a single ``client_id`` column."""
    return clients.where(F.col("id").isNotNull()).select(F.col("id").alias("client_id")).distinct()


def keep_known_clients(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Order rows whose non-null client matches a client record; never repeated."""
    return orders.where(F.col("client_id").isNotNull()).join(
        known_client_ids(clients), "client_id", "left_semi"
    ).select("id", "client_id", "value")


def orphan_rows(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Order rows whose non-null client matches no client record."""
    return orders.where(F.col("client_id").isNotNull()).join(
        known_client_ids(clients), "client_id", "left_anti"
    ).select("id", "client_id", "value")


def orphan_client_ids(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Each unknown client reference with its rows, distinct order ids and money."""
    # Added up before the look-up, so that a busy client meets it as one row.
    per_client = orders.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("id").alias("distinct_order_ids"),
        F.sum("value").alias("value_sum"),
    )
    return per_client.join(known_client_ids(clients), "client_id", "left_anti")


def orders_with_client_name(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Each order row paired with every client record of its client id."""
    named = clients.where(F.col("id").isNotNull()).select(
        F.col("id").alias("client_id"), F.col("name").alias("client_name")
    )
    return orders.where(F.col("client_id").isNotNull()).join(named, "client_id", "inner").select(
        "id", "client_id", "value", "client_name"
    )


def client_key_report(clients: DataFrame) -> DataFrame:
    """Client ids that are missing (one group) or listed more than once."""
    groups = clients.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("name").alias("distinct_names"),
    )
    return groups.where(F.col("id").isNull() | (F.col("records") > 1)).select(
        "id",
        F.when(F.col("id").isNull(), F.lit("null_client_id"))
        .otherwise(F.lit("repeated_client_id"))
        .alias("reason"),
        "records",
        "distinct_names",
    )


def client_name_variants(clients: DataFrame) -> DataFrame:
    """For each non-null client id listed more than once: how its names vary.

    Columns: client_id; records; distinct_names (non-null names exactly as
    stored); distinct_normalized_names (after trimming spaces and lower-
    casing); null_names; cosmetic_only, true when the names differ but only
    by case or surrounding spaces.  Counts rather than name lists, so an id
    listed millions of times costs no more than any other.
    """
    name = F.col("name")
    groups = (
        clients.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("client_id"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(name).alias("distinct_names"),
            F.count_distinct(F.lower(F.trim(name))).alias("distinct_normalized_names"),
            F.count_if(name.isNull()).alias("null_names"),
        )
    )
    return groups.where(F.col("records") > 1).withColumn(
        "cosmetic_only",
        (F.col("distinct_names") > 1) & (F.col("distinct_normalized_names") == 1),
    )
