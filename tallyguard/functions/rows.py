"""Row-wise helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows are repeated in lists of at most this length.
LONGEST_LIST = 4096


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    A count of millions is split into many short lists, so that no single list
    has to fit into memory.
    """
    whole = F.array_repeat(F.lit(LONGEST_LIST), F.floor(F.col(times) / LONGEST_LIST).cast("int"))
    lists = F.concat(whole, F.array((F.col(times) % LONGEST_LIST).cast("int")))
    once = rows.withColumn("_list", F.explode(lists))
    return once.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_list")))).drop("_list", "_one", times)
