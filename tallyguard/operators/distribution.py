"""Summary statistics of client totals and the segments built on them.

Exact percentiles are computed without gathering the values anywhere:

1. Equal values are counted together (a grouped aggregate, so a value shared
   by millions of idle clients becomes one row per task and then one row).
2. The distinct values are range-partitioned, so partition k holds a
   contiguous slice of the sorted values.
3. One row per partition (its row count) gives each partition its starting
   position by a prefix sum over at most ``spark.sql.shuffle.partitions``
   rows.
4. For each requested percentile only the one partition holding its target
   position is scanned with a running sum.

The slices are stored once with their numbers, so that both steps read the
same ones.

Approximate percentiles use Spark's quantile sketch, one sketch for all
requested probabilities.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.money import round_mean_to_cents, to_money
from tallyguard.workspace import new_run_dir

STATISTIC_PROBABILITIES = {"median_value": 0.5, "p10": 0.1, "p90": 0.9}
STATISTIC_COLUMNS = ("mean_value", "median_value", "p10", "p90")
TOTAL_COLUMNS = ("client_name", "order_count", "total_value")


def _probability(p: float) -> Column:
    # Exact decimal, so that ceil(p * n) is never pushed up by binary rounding.
    return F.lit(Decimal(str(p))).cast("decimal(12,10)")


def exact_percentiles(
    df: DataFrame, column: str, probabilities: dict[str, float], num_partitions: int | None = None
) -> DataFrame:
    """One row; for each name, the value at position max(1, ceil(p*n)) of the sorted values.

    Positions count from 1 over the non-null values; no interpolation.  All
    columns are null when there are no values.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # Stored, since range bounds are sampled anew each time they are computed.
    folder = new_run_dir(spark, "percentiles")
    hist.repartitionByRange(n_parts, "_v").withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)

    # A handful of rows: one per range partition.
    by_part = Window.orderBy("_part")
    parts = (
        ranged.groupBy("_part")
        .agg(F.sum("_c").alias("_rows"))
        .select(
            "_part",
            "_rows",
            F.coalesce(
                F.sum("_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_before"),
            F.sum("_rows")
            .over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            .alias("_n"),
        )
    )
    wanted = F.explode(
        F.array(*[F.struct(F.lit(name).alias("_name"), _probability(p).alias("_p"))
                  for name, p in probabilities.items()])
    )
    targets = (
        parts.select("*", wanted.alias("_t"))
        .select(
            "_part",
            "_before",
            "_rows",
            F.col("_t._name").alias("_name"),
            F.greatest(F.lit(1), F.ceil(F.col("_t._p") * F.col("_n"))).cast("bigint").alias("_r"),
        )
        .where((F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_before") + F.col("_rows")))
        .select("_part", "_before", "_name", "_r")
    )
    # At most one target row per probability, so the broadcast side is tiny.
    in_part = Window.partitionBy("_name").orderBy("_v")
    picked = (
        ranged.join(F.broadcast(targets), "_part", "inner")
        .withColumn("_cum", F.col("_before") + F.sum("_c").over(in_part))
        .where(F.col("_cum") >= F.col("_r"))
        .groupBy("_name")
        .agg(F.min("_v").alias("_value"))
    )
    return picked.agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name)
          for name in probabilities]
    )


def total_statistics_exact(totals: DataFrame, column: str = "total_value") -> DataFrame:
    """One row: mean rounded to cents, and exact discrete median, P10 and P90."""
    mean = totals.agg(round_mean_to_cents(column).alias("mean_value"))
    pct = exact_percentiles(totals, column, STATISTIC_PROBABILITIES)
    return mean.crossJoin(pct).select(
        "mean_value", *[to_money(name).alias(name) for name in STATISTIC_PROBABILITIES]
    )


def total_statistics_approx(
    totals: DataFrame, column: str = "total_value", accuracy: int = 10000
) -> DataFrame:
    """One row: mean rounded to cents and sketch-based median, P10 and P90.

    Each percentile is one of the values, at a position within n/accuracy of
    the exact one.
    """
    names = list(STATISTIC_PROBABILITIES)
    probs = F.array(*[F.lit(STATISTIC_PROBABILITIES[n]) for n in names])
    row = totals.agg(
        round_mean_to_cents(column).alias("mean_value"),
        F.percentile_approx(column, probs, accuracy).alias("_q"),
    )
    return row.select(
        "mean_value", *[to_money(F.col("_q")[i]).alias(name) for i, name in enumerate(names)]
    )


def statistics_long(stats: DataFrame) -> DataFrame:
    """The statistics row as (metric, value) rows, values as doubles."""
    return stats.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                      for c in STATISTIC_COLUMNS])
        ).alias("m")
    ).select("m.metric", "m.value")


def _with_stats(totals: DataFrame, stats: DataFrame, *cols: str) -> DataFrame:
    # The statistics are a global aggregate: exactly one row, safe to broadcast.
    return totals.crossJoin(F.broadcast(stats.select(*cols)))


def above_mean(totals: DataFrame, stats: DataFrame) -> DataFrame:
    """Totals strictly above the mean (rounded to cents)."""
    return _with_stats(totals, stats, "mean_value").where(
        F.col("total_value") > F.col("mean_value")
    ).select(*TOTAL_COLUMNS)


def in_band(totals: DataFrame, stats: DataFrame, low: str = "p10", high: str = "p90") -> DataFrame:
    """Totals between two statistics, both ends included."""
    return _with_stats(totals, stats, low, high).where(
        F.col("total_value").between(F.col(low), F.col(high))
    ).select(*TOTAL_COLUMNS)


def above_raw_mean(totals: DataFrame) -> DataFrame:
    """Totals strictly above the exact, unrounded mean: total * n > sum."""
    agg = totals.agg(
        F.sum("total_value").alias("_sum"), F.count("total_value").cast("decimal(20,0)").alias("_n")
    )
    return (
        totals.crossJoin(F.broadcast(agg))
        .where(F.col("total_value") * F.col("_n") > F.col("_sum"))
        .select(*TOTAL_COLUMNS)
    )


def segment_membership(totals: DataFrame, stats: DataFrame) -> DataFrame:
    """Every total with its above-mean and in-band flags, never null."""
    t = F.col("total_value")
    return _with_stats(totals, stats, "mean_value", "p10", "p90").select(
        *TOTAL_COLUMNS,
        F.coalesce(t > F.col("mean_value"), F.lit(False)).alias("above_mean"),
        F.coalesce(t.between(F.col("p10"), F.col("p90")), F.lit(False)).alias("in_band"),
    )


def sort_segment(segment: DataFrame) -> DataFrame:
    """Highest total first, then client name ascending with null first."""
    return segment.orderBy(F.desc("total_value"), F.asc_nulls_first("client_name"))


def top_n(totals: DataFrame, n: int = 20) -> DataFrame:
    """The n highest totals with their position (a distributed top-k, then n rows ranked)."""
    order = [F.desc("total_value"), F.asc_nulls_first("client_name"), F.desc("order_count")]
    best = totals.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        *TOTAL_COLUMNS,
    )


def lowest_n(segment: DataFrame, label: str, n: int = 10) -> DataFrame:
    """The n lowest totals of a segment with their position, tagged with the segment."""
    order = [F.asc("total_value"), F.asc_nulls_first("client_name"), F.asc("order_count")]
    low = segment.orderBy(*order).limit(n)
    return low.select(
        F.lit(label).alias("segment"),
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        *TOTAL_COLUMNS,
    )
