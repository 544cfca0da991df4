"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node is connected to, itself aside: (node, root).

    ``links`` has the longs a and b.  Every round ties the neighbours of a node
    to the smallest of them, first the larger neighbours and then the smaller
    ones, until each component is a star around its smallest node.  Rounds are
    written below ``folder`` and both sides of each join are read from there, so
    that a node with very many links can be split among tasks.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def lowest(edges: DataFrame, name: str) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        return stored(least.select("a", F.least("a", "low").alias("low")), name)

    edges = stored(_downward(links), "links-0")
    mark, turn = None, 0
    while True:
        turn += 1
        both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), f"both-{turn}")
        larger = both.where("b > a").join(lowest(both, f"low-{turn}"), "a")
        half = stored(_downward(larger.select(F.col("b").alias("a"), F.col("low").alias("b"))), f"half-{turn}")
        smaller = half.join(lowest(half, f"least-{turn}"), "a")
        edges = stored(
            _downward(
                smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                    smaller.select("a", F.col("low").alias("b"))
                )
            ),
            f"links-{turn}",
        )
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
