"""Sampled splitters: cut a table into key ranges of about equal size."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 16


def long_array(values) -> Column:
    """A constant array of longs."""
    return F.split(F.lit(",".join(map(str, map(int, values)))), ",").cast("array<bigint>")


def sampled_splitters(
    rows: DataFrame, key: Column, size: Column, identity: Column, total_size: int, ranges: int
) -> list[int]:
    """At most ``ranges - 1`` distinct keys that cut ``rows`` into ranges of about equal size.

    Rows are drawn with a probability in proportion to their size, by a hash of
    ``identity``, so equal input gives equal splitters whatever its partitions.
    The sample holds about ``SAMPLES_PER_RANGE`` keys for each range.
    """
    per_sample = max(1.0, total_size / (ranges * SAMPLES_PER_RANGE))
    uniform = F.pmod(identity, F.lit(1 << 40)) / float(1 << 40)
    drawn = (
        rows.select(key.alias("k"), (size / per_sample).alias("w"), uniform.alias("u"))
        .where("u < w")
        .select("k", F.greatest("w", F.lit(1.0)).alias("w"))
        .toPandas()
        .sort_values(["k", "w"])
    )
    if drawn.empty:
        return []
    reached = np.cumsum(drawn["w"].to_numpy())
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return sorted({int(k) for k in drawn["k"].to_numpy()[cuts]})


def count_below(key: Column, splitters: list[int], *, or_equal: bool) -> Column:
    """How many of the sorted ``splitters`` are below ``key`` (or equal to it).

    Looks at every n-th splitter first and then at the n that follow the last
    one passed, where n is the root of their number.
    """
    if not splitters:
        return F.lit(0)
    step = math.isqrt(len(splitters) - 1) + 1

    def passed(array: Column) -> Column:
        return F.size(F.filter(array, lambda s: (s <= key) if or_equal else (s < key)))

    coarse = passed(long_array(splitters[::step]))
    before = (F.greatest(coarse, F.lit(1)) - 1) * step
    return before + passed(F.slice(long_array(splitters), before + 1, step))
