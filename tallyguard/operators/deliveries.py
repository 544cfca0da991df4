"""What delivered files change over time: names of clients and orders lost to files sent twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.references import keep_known_clients
from tallyguard.schemas import MONEY_TOTAL_TYPE

RESENT_ENDING = "-resent.jsonl"


def name_history(records: DataFrame) -> DataFrame:
    """The names of each client id over time, one row per version.

    ``records`` has id, name, landed_at, file_name, line_no and place (within the
    line).  Of an id's records that landed together the last one counts.  A
    version starts with the first record and wherever the name differs from the
    one before; null is a name of its own.  Records without an id are left out.
    Returns client_id, name, valid_from and valid_to (null for the current one).
    """
    # One row per id and arrival, so that the windows stay small for a busy id too.
    last = F.max_by("name", F.struct("file_name", "line_no", "place"))
    arrived = records.where("id IS NOT NULL").groupBy("id", "landed_at").agg(last.alias("name"))
    in_time = Window.partitionBy("id").orderBy("landed_at")
    started = arrived.withColumns({
        "first": F.row_number().over(in_time) == 1, "before": F.lag("name").over(in_time)
    }).where(F.col("first") | ~F.col("name").eqNullSafe(F.col("before")))
    return started.select(
        F.col("id").alias("client_id"),
        "name",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def is_resent(file_name: str = "file_name") -> Column:
    return F.col(file_name).endswith(RESENT_ENDING)


def lost_to_resends(records: DataFrame, clients: DataFrame) -> DataFrame:
    """Orders that would be accepted if all re-sent files were left out, but are not with them.

    ``records`` has file_name, id, client_id and value.  Returns file_name (each
    re-sent file that repeats the order), id and value (as it was accepted).

    An order is accepted when its id has one row in all, which passes the row
    rules.  So one aggregate tells both outcomes: without the re-sent files the
    id has one good row, and with them it has more.
    """
    once = F.when(~is_resent(), F.struct("client_id", "value"))
    per_id = (
        records.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.count("*").alias("rows"), F.count(once).alias("kept"), F.max(once).alias("row"))
        .where("kept = 1 AND rows > 1")
        .select("id", "row.*")
        .where("value > 0")
    )
    repeated = records.where(is_resent() & F.col("id").isNotNull()).select("file_name", "id").distinct()
    return repeated.join(keep_known_clients(per_id, clients), "id").select("file_name", "id", "value")


def resent_file_impact(lines: DataFrame, lost: DataFrame) -> DataFrame:
    """Per re-sent file: whether it copies its original exactly, and the orders and money lost to it.

    ``lines`` are the delivered lines and ``lost`` is ``lost_to_resends``.
    """
    original = F.regexp_replace("file_name", f"{RESENT_ENDING}$", ".jsonl")
    resent = lines.where(is_resent()).select("file_name", original.alias("original"), "line_no", "line")
    first = lines.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("first_line"))
    # Equal files have equally many lines, and each line of one is found in the other.
    matched = resent.join(first, ["original", "line_no"], "left").groupBy("file_name", "original").agg(
        F.count("*").alias("lines"), F.count_if(F.col("line") == F.col("first_line")).alias("equal")
    )
    lengths = first.groupBy("original").agg(F.count("*").alias("first_lines"))
    sums = lost.groupBy("file_name").agg(F.count("*").alias("lost_orders"), F.sum("value").alias("lost_value"))
    return (
        matched.join(lengths, "original", "left")
        .join(sums, "file_name", "left")
        .select(
            "file_name",
            F.coalesce((F.col("equal") == F.col("lines")) & (F.col("lines") == F.col("first_lines")), F.lit(False)).alias(
                "exact_copy"
            ),
            F.coalesce("lost_orders", F.lit(0)).cast("bigint").alias("lost_orders"),
            F.coalesce("lost_value", F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("lost_value"),
        )
    )
