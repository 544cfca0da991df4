"""Exact search for the largest inner products between vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.ranges import count_below, long_array, sampled_splitters
from tallyguard.workspace import new_run_dir

BUCKET_VECTORS = 4096
QUERY_BLOCK = 2048
SEED_VECTORS = 2048
#: From this cosine on, a bucket is searched by coordinates, below it by length.
COORDINATE_COSINE = 0.5
PROBED_COORDINATES = 4
MATCHES = "query_id long, vec_id long, score long"


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner product.

    Both inputs have vec_id and vector (an array of longs whose products fit a
    long).  Vectors are grouped into buckets of similar length.  The longest
    vectors of all give each query a first score to beat; this score and a
    bucket's length tell which cosine a vector of the bucket needs, so that
    short buckets are never visited, and within the others the vectors are
    pruned by their strongest coordinates or by length before their products
    are computed.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  Rows with a null id or vector take no part, vectors of
    different dimensions have no product, and a vec_id given twice counts once,
    with its best score.  Other columns are ignored; empty tables give no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "products")
    _with_length(vectors).write.parquet(folder)
    stored = spark.read.parquet(folder)
    count = stored.count()

    # Buckets: ranges of length cut by splitters, the crowded ones divided by id.
    length = F.col("length")
    splitters = sampled_splitters(
        stored, length, F.lit(1), F.xxhash64("vec_id"), count, max(1, count // BUCKET_VECTORS)
    )
    ranged = stored.withColumn(
        "range",
        count_below(length, splitters, or_equal=False) + count_below(length, splitters, or_equal=True),
    )
    parts = np.ones(2 * len(splitters) + 1, dtype=np.int64)
    for part, rows in ranged.groupBy("range").count().collect():
        parts[part] = -(-rows // BUCKET_VECTORS)
    first = np.concatenate([[0], np.cumsum(parts)])
    place = F.col("range") + 1
    bucket = F.element_at(long_array(first), place) + F.pmod(
        F.xxhash64("vec_id"), F.element_at(long_array(parts), place)
    )

    seeds = stored.orderBy(F.desc("length"), "vec_id").limit(SEED_VECTORS).toPandas()
    seed_ids, seed_sets = seeds["vec_id"].to_numpy(), _by_dimension(seeds["vector"])

    def first_bucket(batches):
        """Add the score to beat and the first bucket long enough to reach it."""
        for batch in batches:
            rows = batch.to_pandas()
            floor = np.full(len(rows), -np.inf)
            for size, at in _by_dimension(rows["vector"]).items():
                if size in seed_sets:
                    others = seed_sets[size]
                    scores = _products(_matrix(rows["vector"], at), _matrix(seeds["vector"], others))
                    scores[rows["vec_id"].to_numpy()[at][:, None] == seed_ids[others]] = -np.inf
                    if len(set(seed_ids[others])) == len(others) > k:
                        floor[at] = np.partition(scores, -k, axis=1)[:, -k]
            norms = np.sqrt(rows["length"].to_numpy(dtype=float))
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.where(floor > 0, np.square(floor / norms) * (1 - 1e-9), 0)
            part = 2 * np.searchsorted(splitters, needed) if splitters else np.zeros(len(rows), int)
            names = [*batch.schema.names, "floor", "first"]
            yield pa.record_batch([*batch.columns, pa.array(floor), pa.array(first[part])], names)

    asked = _with_length(queries).dropDuplicates(["vec_id"])
    blocks = 1 + asked.count() // QUERY_BLOCK
    query_rows = (
        asked.mapInArrow(first_bucket, "vec_id long, vector array<long>, length long, floor double, first long")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .withColumn("bucket", F.explode(F.sequence("first", F.lit(int(first[-1]) - 1).cast("long"))))
    )
    vector_rows = ranged.withColumn("bucket", bucket).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(asked: pa.Table, bucket: pa.Table) -> pa.Table:
        return _search(asked.to_pandas(), bucket.to_pandas(), k)

    found = (
        query_rows.groupBy("bucket", "block")
        .cogroup(vector_rows.groupBy("bucket", "block"))
        .applyInArrow(search, MATCHES)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _with_length(vectors: DataFrame) -> DataFrame:
    square_sum = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .dropna()
        .withColumn("length", square_sum)
    )


def _by_dimension(vectors) -> dict[int, np.ndarray]:
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    return {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)}


def _matrix(vectors, at: np.ndarray) -> np.ndarray:
    return np.stack([vectors.iloc[i] for i in at]).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products as doubles where these hold them, else as integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return a.astype(float) @ b.T.astype(float) if most < 2**53 else (a @ b.T).astype(object)


def _search(queries, vectors, k: int) -> pa.Table:
    """The best ``k`` of one bucket for each query, without those that cannot reach its floor."""
    found = []
    groups = _by_dimension(vectors["vector"])
    for size, asked in _by_dimension(queries["vector"]).items():
        if size not in groups:
            continue
        at = groups[size][np.argsort(vectors["vec_id"].to_numpy()[groups[size]], kind="stable")]
        ids, matrix = vectors["vec_id"].to_numpy()[at], _matrix(vectors["vector"], at)
        copies = np.unique(ids, return_counts=True)[1].max()
        lengths = np.sqrt(vectors["length"].to_numpy(dtype=float)[at])
        angles = np.arccos(np.clip(matrix / np.maximum(lengths, 1)[:, None], -1, 1))
        wanted = _matrix(queries["vector"], asked)
        norms = np.sqrt(queries["length"].to_numpy(dtype=float)[asked])
        floors = queries["floor"].to_numpy(dtype=float)[asked]
        for i, query_id in enumerate(queries["vec_id"].to_numpy()[asked]):
            near = ids != query_id
            if floors[i] > 0:
                cosine = floors[i] / (norms[i] * lengths.max()) * (1 - 1e-9)
                if cosine > 1:
                    continue
                if cosine >= COORDINATE_COSINE:
                    # Two directions differ in no angle to an axis by more than in their own angle.
                    for axis in np.argsort(-np.abs(wanted[i]))[:PROBED_COORDINATES]:
                        angle = np.arccos(np.clip(wanted[i, axis] / norms[i], -1, 1))
                        near &= np.abs(angles[:, axis] - angle) <= np.arccos(cosine) + 1e-6
                else:
                    near &= lengths * norms[i] >= floors[i] * (1 - 1e-9)
            near = np.flatnonzero(near)
            scores = _products(wanted[i : i + 1], matrix[near])[0]
            enough = k * copies  # so many rows hold k different ids
            if len(scores) > enough:
                best = scores >= np.partition(scores, -enough)[-enough]
                near, scores = near[best], scores[best]
            seen: dict[int, int] = {}
            for j in np.argsort(-scores, kind="stable"):  # ids ascend, so ties keep their order
                seen.setdefault(int(ids[near[j]]), int(scores[j]))
                if len(seen) == k:
                    break
            found += [(int(query_id), vec_id, score) for vec_id, score in seen.items()]
    columns = zip(*found) if found else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
