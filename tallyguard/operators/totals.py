"""Per-client counts and exact totals of accepted orders.

Orders are aggregated by client id first (a partial aggregate per task turns a
busy client's millions of rows into one row per task) and only then joined to
the client records, so the join sees one row per client.  Client records with
a null id can match nothing; they skip the join instead of crowding into the
single partition that all null keys hash to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.money import money_zero
from tallyguard.operators.references import known_client_ids

BILLION = 1_000_000_000


def totals_by_client_id(valid: DataFrame) -> DataFrame:
    """Count and exact sum of the accepted orders of each client id that has any."""
    return valid.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("value").alias("total_value"),
    )


def _zero_filled(count_col: str = "order_count", total_col: str = "total_value"):
    return [
        F.coalesce(F.col(count_col), F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce(F.col(total_col), money_zero()).alias("total_value"),
    ]


def client_totals(valid: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per client record: its name, accepted-order count and total.

    Repeated records repeat the row with the true figures (the totals are
    joined per record, never multiplied); records without accepted orders,
    including every null-id record, show 0 and 0.00.  Unsorted.
    """
    totals = totals_by_client_id(valid)
    keyed = (
        clients.where(F.col("id").isNotNull())
        .join(totals, F.col("id") == totals["client_id"], "left")
        .select(F.col("name").alias("client_name"), *_zero_filled())
    )
    unkeyed = clients.where(F.col("id").isNull()).select(
        F.col("name").alias("client_name"),
        F.lit(0).cast("bigint").alias("order_count"),
        money_zero().alias("total_value"),
    )
    return keyed.unionByName(unkeyed)


def sort_totals(totals: DataFrame) -> DataFrame:
    """Presentation order of the totals report: highest total first."""
    return totals.orderBy(F.desc("total_value"))


def client_totals_by_id(valid: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per distinct non-null client id, idle ones included, with its record count."""
    records = (
        clients.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("client_id"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    totals = totals_by_client_id(valid).withColumnRenamed("client_id", "tid")
    return records.join(totals, F.col("client_id") == F.col("tid"), "left").select(
        "client_id", *_zero_filled(), "records"
    )


def idle_clients(valid: DataFrame, clients: DataFrame) -> DataFrame:
    """Client records with no accepted order (null-id records always)."""
    served = valid.select("client_id").distinct()
    keyed = clients.where(F.col("id").isNotNull()).join(
        served, F.col("id") == served["client_id"], "left_anti"
    )
    unkeyed = clients.where(F.col("id").isNull())
    return keyed.unionByName(unkeyed).select(
        F.col("id").alias("client_id"), F.col("name").alias("client_name")
    )


def total_overflow_clients(valid: DataFrame, threshold: int = BILLION) -> DataFrame:
    """Client ids whose accepted total reaches ``threshold`` (one billion by default).

    Accepted orders only reference known clients, so every row is a client id
    present in the client records.
    """
    return totals_by_client_id(valid).where(F.col("total_value") >= F.lit(threshold))


def client_rejection_counts(orders: DataFrame, valid: DataFrame, clients: DataFrame) -> DataFrame:
    """Per non-null client reference of the orders: rows, accepted rows, rejected rows, known."""
    rows = (
        orders.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    accepted = valid.groupBy("client_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    known = known_client_ids(clients).withColumn("known", F.lit(True))
    valid_rows = F.coalesce(F.col("valid_rows"), F.lit(0).cast("bigint"))
    return (
        rows.join(accepted, "client_id", "left")
        .join(known, "client_id", "left")
        .select(
            "client_id",
            "order_rows",
            valid_rows.alias("valid_rows"),
            (F.col("order_rows") - valid_rows).alias("rejected_rows"),
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        )
    )


def active_client_totals(kept_orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Totals of deduplicated, otherwise unchecked orders per (client id, name) that has any.

    Orders are summed per client id before meeting the distinct (id, name)
    pairs, so a busy client reaches the join as one row.
    """
    per_client = (
        kept_orders.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("id").alias("order_count"),
            F.sum("value").alias("total_value"),
        )
    )
    pairs = (
        clients.where(F.col("id").isNotNull())
        .select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
        .distinct()
    )
    return pairs.join(per_client, "client_id", "inner").select(
        "client_id", "client_name", "order_count", "total_value"
    )
