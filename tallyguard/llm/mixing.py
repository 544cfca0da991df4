"""Mix groups of documents, such as sources, to target sizes by entropy balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.workspace import new_run_dir

#: Newton steps between two looks at how far the sizes still are from the targets.
STEPS_AT_ONCE = 4
MOST_ROUNDS = 12
TOLERANCE = 1e-4
ROUNDING_BINS = 1 << 16
FILLING_PASSES = 4


def mix_groups(
    docs: DataFrame,
    *,
    id_column: str,
    group_column: str,
    size_column: str,
    weights: Sequence[float],
    share: float,
    most: int,
) -> DataFrame:
    """How often a mix takes each document, so that every group comes near its target size.

    The groups, ordered by code point with null last, have the ``weights`` in
    turn and share ``share`` times the size of all documents by weight.  No
    group gets more than ``most`` times its own size; what is above goes to the
    others, again by weight.

    Of all rates that meet the targets, with none above ``most``, those nearest
    to taking every document once are chosen, in relative entropy.  A document
    counts in it with its size plus the mean size, so that neither long nor
    short ones carry the whole change.  Its rate is then an exponential of its
    size over that sum, times one multiplier for its group, which Newton steps
    find from the convex dual.  Rates become whole copies by sequential Poisson
    sampling: the fractions compete for what is missing to the target.

    Returns id, group and size with source_size and target (both of the group),
    rate, copies (0 to ``most``) and taken (copies times size).  Draws depend on
    the row alone, so reruns agree, and equal rows are taken alike.  Sizes that
    are null or negative count as 0, ids may be null or repeated, other columns
    are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mix")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    size = F.greatest(F.coalesce(F.col(size_column), F.lit(0)), F.lit(0)).cast("long")
    rows = stored(
        docs.select(
            F.col(id_column).alias("_id"),
            F.col(group_column).alias("_group"),
            # A key that is never null, so that the null group can be joined.
            F.concat(F.col(group_column).isNull().cast("string"), F.coalesce(F.col(group_column), F.lit(""))).alias("key"),
            size.alias("size"),
        ),
        "rows",
    )
    # A rate depends on group and size alone, so the steps need one row for each pair of them.
    profile = stored(rows.groupBy("key", "size").agg(F.count("*").alias("docs")), "profile")
    targets = target_sizes(profile, weights, share, most)
    multipliers = solve(profile, targets, most, stored)

    rated = rows.join(multipliers, "key").withColumn("rate", rate(most))
    draw = (F.pmod(F.xxhash64("_id", "key", "size"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    fraction = F.col("rate") - F.floor("rate")
    # The smaller a draw is against the fraction, the earlier the document gets one more copy.
    turn = F.when(fraction > 0, F.floor(draw / (draw + fraction) * ROUNDING_BINS))
    rated = rated.withColumns({"turn": turn, "copies": F.floor("rate")})
    missing = rated.groupBy("key").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")
    )
    bins = rated.where("turn IS NOT NULL").groupBy("key", "turn").agg(F.sum("size").alias("gain"))
    chosen = fill(bins.join(missing, "key")).select("key", "turn", F.lit(1).alias("extra"))
    return (
        rated.join(chosen, ["key", "turn"], "left")
        .withColumn("copies", F.col("copies") + F.coalesce("extra", F.lit(0)))
        .select(
            F.col("_id").alias(id_column),
            F.col("_group").alias(group_column),
            F.col("size").alias(size_column),
            "source_size",
            "target",
            "rate",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def fill(bins: DataFrame) -> DataFrame:
    """The ``bins`` whose gain together comes to what their group is missing, or just below.

    Bins are taken by turn until the next one is too large; later passes add
    smaller ones to what is still missing.  A group has at most ``ROUNDING_BINS``.
    """
    group = Window.partitionBy("key")
    bins = bins.withColumn("chosen", F.lit(False))
    for _ in range(FILLING_PASSES):
        fits = ~F.col("chosen") & (F.col("gain") <= F.col("missing"))
        reached = F.sum(F.when(fits, F.col("gain")).otherwise(0)).over(group.orderBy("turn"))
        bins = bins.withColumn("added", fits & (reached <= F.col("missing"))).withColumns({
            "chosen": F.col("chosen") | F.col("added"),
            "missing": F.col("missing") - F.sum(F.when(F.col("added"), F.col("gain")).otherwise(0)).over(group),
        })
    return bins.where("chosen")


def target_sizes(profile: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per group its source_size, documents and target.  One row per group meets in one task."""
    groups = profile.groupBy("key").agg(
        F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("source_docs")
    )
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * F.lit(float(most))
    # Groups fill up in this order as the size per weight rises.  With the first of them full, the
    # others reach some size per weight, and the largest of these is the one that fits the total.
    filling = Window.orderBy(cap / F.col("weight"), "key")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        groups.withColumn("weight", weight)
        .withColumn("level", (total - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("key", "source_size", "source_docs", F.least(cap, F.col("weight") * F.col("level")).alias("target"))
    )


def exponent() -> Column:
    """What a group's multiplier is multiplied with: the size over size plus mean size."""
    mean = F.col("source_size") / F.col("source_docs")
    return F.coalesce(F.try_divide(F.col("size"), F.col("size") + mean), F.lit(0.0))


def rate(most: float) -> Column:
    """How often a document is taken, given the multiplier of its group."""
    return F.least(F.exp(F.col("multiplier") * exponent()), F.lit(float(most)))


def solve(profile: DataFrame, targets: DataFrame, most: float, stored) -> DataFrame:
    """``targets`` with the multiplier at which the rates of each group meet its target.

    The size that a group reaches rises with its multiplier, so each step also
    narrows the range that holds the solution; a Newton step out of that range
    is replaced by its middle.
    """
    # From the upper end on, even the shortest document is taken ``most`` times.
    highest = math.log(most) * (1 + F.try_divide("source_size", "source_docs"))
    state = targets.withColumns({
        "low": F.lit(-1e6),
        "high": highest,
        "multiplier": F.when(F.col("target") >= F.col("source_size") * most, highest).otherwise(F.lit(0.0)),
    })
    names = ["source_size", "source_docs", "target", "low", "high", "multiplier"]
    for turn in range(MOST_ROUNDS):
        for _ in range(STEPS_AT_ONCE):
            weighted = F.col("docs") * F.col("size") * rate(most)
            reached = profile.join(state, "key").groupBy("key").agg(
                *[F.first(name).alias(name) for name in names],
                F.sum(weighted).alias("reached"),
                F.sum(F.when(rate(most) < most, weighted * exponent()).otherwise(0.0)).alias("slope"),
            )
            gap = F.col("target") - F.col("reached")
            near = F.abs(gap) <= F.col("target") * TOLERANCE
            newton = F.col("multiplier") + F.try_divide(gap, F.col("slope"))
            state = (
                reached.withColumn("low", F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low")))
                .withColumn("high", F.when(gap < 0, F.col("multiplier")).otherwise(F.col("high")))
                .withColumn("gap", F.when(near, F.lit(0.0)).otherwise(F.abs(gap)))
                .withColumn(
                    "multiplier",
                    F.when(near, F.col("multiplier"))
                    .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                    .otherwise((F.col("low") + F.col("high")) / 2),
                )
            )
        state = stored(state.select("key", *names, "gap"), f"multipliers-{turn}")
        if state.where("gap > 0").isEmpty():
            break
    return state.drop("gap")
