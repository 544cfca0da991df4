"""Divide records into shards of nearly equal size by sampled splitters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.ranges import count_below, long_array, sampled_splitters
from tallyguard.workspace import new_run_dir

RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 1_000_000


def shard_by_size(
    records: DataFrame, shards: int, *, id_column: str, group_column: str, size_column: str
) -> DataFrame:
    """Add a shard number and a gapless slot within it; shard sizes are nearly equal.

    Records are ordered by ``group_column`` (a long, such as a hash of the
    text), so that a group stays together unless a shard boundary falls into
    it.  Size-weighted samples give splitters, which cut that order into many
    small ranges; each splitter is a range of its own, so a group larger than a
    range stands alone, and ranges that turn out overfull are subdivided by id.
    Exact sizes of the ranges then place every record in the whole order, and a
    shard is an equal share of it: its size differs from the mean by no more
    than the largest record.

    All input columns are kept, so narrow records cost little and whole ones
    can be written out by shard.  Null ids, groups and sizes (counted as 0) are
    allowed, as are repeated records; an empty table gives an empty result.
    Columns named shard or slot are replaced.
    """
    spark = records.sparkSession
    folder = new_run_dir(spark, "shards")
    # Several steps read the records, and all must see the same ones.
    records.drop("shard", "slot").withColumns(
        {
            "_group": F.coalesce(F.col(group_column).cast("long"), F.lit(0)),
            "_size": F.coalesce(F.col(size_column).cast("long"), F.lit(0)),
            "_spread": F.xxhash64(id_column, group_column),
        }
    ).write.parquet(folder)
    kept = spark.read.parquet(folder)
    rows, total = kept.agg(F.count("*"), F.sum("_size")).first()
    total = total or 0
    ranges = max(RANGES_PER_SHARD * shards, rows // ROWS_PER_RANGE)
    splitters = sampled_splitters(
        kept, F.col("_group"), F.col("_size"), F.col("_spread"), total, ranges
    )
    group = F.col("_group")
    ranged = kept.withColumn(
        "_range",
        count_below(group, splitters, or_equal=False) + count_below(group, splitters, or_equal=True),
    )

    # One row per range, so at most two per splitter, comes to the driver.
    found = ranged.groupBy("_range").agg(F.sum("_size"), F.count("*")).collect()
    parts = np.ones(2 * len(splitters) + 1, dtype=np.int64)
    for r, size, count in found:
        parts[r] = max(1, -(-size * ranges // max(1, 2 * total)), -(-count // ROWS_PER_RANGE))
    first = np.concatenate([[0], np.cumsum(parts)])
    place = F.col("_range") + 1
    celled = ranged.withColumn(
        "_cell",
        F.element_at(long_array(first), place)
        + F.pmod("_spread", F.element_at(long_array(parts), place)),
    )
    sizes, counts = np.zeros((2, first[-1] + 1), dtype=np.int64)
    for c, size, count in celled.groupBy("_cell").agg(F.sum("_size"), F.count("*")).collect():
        sizes[c + 1], counts[c + 1] = size, count

    order = Window.partitionBy("_cell").orderBy("_group", id_column, "_size")
    cell = (F.col("_cell") + 1).cast("int")
    middle = (
        F.element_at(long_array(np.cumsum(sizes)), cell)
        + F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("_size") / 2
    )
    placed = celled.withColumns(
        {
            "shard": F.least(
                F.floor(middle / (max(total, 1) / shards)), F.lit(shards - 1)
            ).cast("int"),
            "_row": F.element_at(long_array(np.cumsum(counts)), cell) + F.row_number().over(order) - 1,
        }
    )
    starts = np.zeros(shards, dtype=np.int64)
    for shard, row in placed.groupBy("shard").agg(F.min("_row")).collect():
        starts[shard] = row
    return placed.withColumn(
        "slot", F.col("_row") - F.element_at(long_array(starts), F.col("shard") + 1)
    ).drop("_group", "_size", "_spread", "_range", "_cell", "_row")
