"""Group near copies: an exact join of documents on the Jaccard similarity of their shingles.

Jaccard distance is a metric, so a document's distances to a few pivots bound
its distance to every other document.  That only helps among documents that
have something in common; most are as far as can be from any pivot.  Documents
are therefore first divided into regions that share uncommon shingles, which no
link can leave, and the pivots do their work inside a region.  They also split
regions that are too large for one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.components import connected_components
from tallyguard.llm.words import SMALL_SLICE_BYTES, hash_words, slices, spans, split_words
from tallyguard.workspace import new_run_dir

SHINGLE_WORDS = 5
#: This part of a set is sampled beyond what a linked set may lack.
SAMPLE_PART = 4
PIVOTS = 8
#: About as many shingles are compared in one group.
GROUP_SHINGLES = 1 << 21
#: Up to so many rows of 24 bytes are sent to the texts; beyond, the texts are shuffled to the rows.
SENT_ROWS = 1 << 21
LINKS = "a long, b long"


def group_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets are at least ``percent`` % similar.

    ``docs`` has doc_id and text.  A set holds the distinct runs of five words
    (A-Z lower-cased), or the whole text as one run if it has fewer.  Returns
    for each row doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.  Null, empty and blank texts have no shingles and no links.
    Rows without an id have no links and a null component_id; rows that share
    an id share its links.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    sizes = stored(docs.mapInArrow(_sizes, "doc_id long, text_hash long, n_shingles long, node long"), "sizes")
    # Equal sets are one node, and one text stands for them.
    filled = sizes.where("doc_id IS NOT NULL AND n_shingles > 0")
    one = F.min(F.struct("doc_id", "text_hash")).alias("one")
    sets = stored(
        filled.groupBy("node").agg(one, F.max("n_shingles").alias("n_shingles"))
        .select("node", "one.doc_id", "one.text_hash", "n_shingles"),
        "sets",
    )

    # Linked documents share several of the shingles with their lowest hashes.  Of
    # those, the ones that no other document has tie it to nothing, and they come first.
    # Dealt by shingle, they are compared and counted where they are.
    samples = texts.mapInArrow(lambda batches: _samples(batches, percent), "shingle long, node long")
    samples = samples.repartition("shingle").distinct()
    shared = (
        samples.withColumn("n", F.count("*").over(Window.partitionBy("shingle")))
        .where("n > 1")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("shared"))
    )
    sampled, needed = _sample_size(F.col("n_shingles"), percent)
    alone = sampled - F.size("shared")
    ties = stored(
        shared.join(sets, "node")
        .select("node", F.explode(F.slice("shared", 1, F.greatest(sampled - needed + 1 - alone, F.lit(0)))).alias("s"))
        .select("node", F.col("s.shingle").alias("shingle")),
        "ties",
    )
    # Both sides come from storage, so that a very common shingle can be split among tasks.
    lowest = stored(ties.groupBy("shingle").agg(F.min("node").alias("b"), F.max("node").alias("last")), "lowest")
    lowest = lowest.where("b < last").drop("last")
    ties = ties.join(lowest, "shingle").select(F.col("node").alias("a"), "b")
    # No link leaves a region of documents that are tied to each other.
    regions = connected_components(ties, f"{folder}/regions")
    members = stored(
        regions.unionByName(regions.select(F.col("root").alias("node"), "root").distinct())
        .withColumnRenamed("root", "region")
        .join(sets, "node"),
        "members",
    )
    parts = F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts")
    members = members.join(members.groupBy("region").agg(parts), "region")

    def link(group: pa.Table) -> pa.Table:
        return _linked(group["doc_id"].to_numpy(), group["text"].combine_chunks(), percent)

    inside = _with_texts(texts, members.where("parts = 1").select("doc_id", "text_hash", "region"))
    links = inside.groupBy("region").applyInArrow(link, LINKS)
    large, level = members.where("parts > 1"), 0
    while not large.isEmpty():
        level += 1
        star, groups, large = _split(texts, large, percent, lambda df, name: stored(df, f"{name}-{level}"))
        links = links.unionByName(star).unionByName(groups.groupBy("region", "cell", "x", "y").applyInArrow(link, LINKS))
    copies = filled.join(sets.select("node", F.col("doc_id").alias("b")), "node").select(F.col("doc_id").alias("a"), "b")
    roots = connected_components(links.unionByName(copies), f"{folder}/components")
    return (
        sizes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    )


def _with_texts(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Join rows that have doc_id and text_hash to their texts.

    Few documents are tied to others, so a table of them that is small enough
    spares shuffling all the texts that have no part in the comparison.
    """
    sent = F.broadcast(rows) if rows.count() <= SENT_ROWS else rows
    return texts.join(sent, ["doc_id", "text_hash"])


def _split(texts: DataFrame, members: DataFrame, percent: int, stored) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links to one pivot of each large region, small groups, and large cells as regions; together they hold all links.

    Documents linked to the same pivot need not be compared with each other.  Each
    of the rest belongs to the cell of its nearest pivot, or to the last cell if it
    is far from all, and meets there whatever the triangle inequality lets be linked
    to it.  A large cell of at most half its region is a region of its own, to be split
    by new pivots.  In all others, the cell's rest and what it meets are dealt into
    parts, and each part of the one is grouped with each part of the other.
    """
    far = 1 - percent / 100 + 1e-9
    spread = F.xxhash64("doc_id", "text_hash")
    pivots = (
        members.groupBy("region", F.pmod(spread, F.lit(PIVOTS)).alias("pivot"))
        .agg(F.min(F.struct(spread.alias("spread"), "doc_id", "text_hash")).alias("p"), F.max("parts").alias("parts"))
        .select("region", "parts", "p.doc_id", "p.text_hash")
    )
    key = ["doc_id", "text_hash"]
    dealt = _with_texts(texts, members.withColumn("part", F.pmod(spread, "parts"))).select(
        "region", "part", "n_shingles", *key, "text"
    )
    asked = stored(_with_texts(texts, pivots), "pivots").select(
        "region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), *key, "text"
    )
    measured = stored(
        dealt.groupBy("region", "part")
        .cogroup(asked.groupBy("region", "part"))
        .applyInArrow(
            _measure, "region long, n_shingles long, doc_id long, text_hash long, text string, distances array<double>"
        ),
        "measured",
    )
    most = stored(
        measured.select("region", F.posexplode("distances").alias("pivot", "distance"))
        .where(F.col("distance") <= far)
        .groupBy("region", "pivot")
        .count()
        .groupBy("region")
        .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("most")),
        "most",
    )
    nearest = F.array_min("distances")
    placed = measured.join(most, "region").select(
        "region", "n_shingles", *key, "text", "distances", nearest.alias("nearest"),
        (F.element_at("distances", F.col("most") + 1) > far).alias("rest"),
    )
    linked = placed.where("NOT rest")
    star = linked.select("region", F.col("doc_id").alias("a")).join(
        linked.groupBy("region").agg(F.min("doc_id").alias("b")), "region"
    ).select("a", "b")

    last = F.lit(PIVOTS)
    home = F.when(F.col("nearest") + far >= 1, last).otherwise(F.array_position("distances", F.col("nearest")) - 1)
    rest = placed.where("rest").withColumn("cell", home.cast("int"))
    near = F.transform(
        "distances", lambda d, i: F.when((d < 1) & (d <= F.col("nearest") + 2 * far), i)
    )
    cells = F.array_compact(F.concat(near, F.array(F.when(F.col("nearest") >= 1 - 2 * far, last))))
    met = placed.withColumn("cell", F.explode(cells))
    parts = F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)
    whole = members.groupBy("region").agg(F.max("parts").alias("whole"))
    sizes = stored(
        rest.groupBy("region", "cell").agg(parts.alias("xs"))
        .join(met.groupBy("region", "cell").agg(parts.alias("ys")), ["region", "cell"])
        .join(whole, "region")
        .withColumn("again", F.expr("ys > 1 AND 2 * ys <= whole")),
        "cells",
    )
    # What is left of a cell is among the documents it meets.
    large = stored(
        met.join(sizes.where("again"), ["region", "cell"]).select(
            F.xxhash64("region", "cell").alias("region"), F.col("ys").alias("parts"), "n_shingles", *key
        ),
        "large",
    )

    def dealt_by(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        return df.join(sizes.where("NOT again"), ["region", "cell"]).select(
            "region", "cell", F.pmod(F.xxhash64("text_hash", "doc_id"), f"{own}s").alias(own), every.alias(other),
            "doc_id", "text",
        )

    return star, dealt_by(rest, "x", "y").unionByName(dealt_by(met, "y", "x")), large


def _measure(part: pa.Table, pivots: pa.Table) -> pa.Table:
    """The distances of a part's documents to the pivots of their region."""
    pivots = pivots.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    shingles, sizes = shingle_sets(part["text"].combine_chunks())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    others, lengths = shingle_sets(pivots["text"].combine_chunks())
    distances = []
    for own in np.split(others, np.cumsum(lengths)[:-1]):
        shared = np.bincount(owner, np.isin(shingles, own), len(sizes))
        distances.append(1 - shared / (sizes + len(own) - shared))
    ends = np.arange(len(sizes) + 1, dtype=np.int32) * len(distances)
    rows = pa.ListArray.from_arrays(ends, np.array(distances).T.ravel())
    return part.drop_columns(["part"]).append_column("distances", rows)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles as sorted hashes, one text after the other, and their numbers."""
    codes, words, counts = split_words(texts, lower=True)
    hashes = hash_words(words.to_numpy(zero_copy_only=False).tolist()).view(np.uint64)[codes]
    starts = np.cumsum(counts) - counts
    runs = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ends = np.cumsum(runs)
    shingles = np.empty(runs.sum(), np.int64)
    long = counts >= SHINGLE_WORDS
    if long.any():
        last = len(hashes) - SHINGLE_WORDS + 1
        every = _run_hashes([hashes[i : last + i] for i in range(SHINGLE_WORDS)])
        shingles[spans((ends - runs)[long], runs[long])] = every[spans(starts[long], runs[long])]
    for size in range(1, SHINGLE_WORDS):
        short = counts == size
        shingles[ends[short] - 1] = _run_hashes([hashes[starts[short] + i] for i in range(size)])
    for a, b in zip((ends - runs).tolist(), ends.tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[(ends - runs)[runs > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return shingles[new], before[ends] - before[ends - runs]


def _run_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of many runs of words at once; each array holds the hashes of one word of every run."""
    mixed = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += word
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed.view(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SMALL_SLICE_BYTES):
        shingles, sizes = shingle_sets(batch["text"])
        columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes), pa.array(_set_hashes(shingles, sizes))]
        yield pa.record_batch(columns, ["doc_id", "text_hash", "n_shingles", "node"])


def _set_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each text's whole set."""
    ends = np.cumsum(sizes)
    parts = (shingles[a:b].tobytes() for a, b in zip(ends - sizes, ends))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(sizes)).view(np.int64)


def _sample_size(sizes: Column, percent: int) -> tuple[Column, Column]:
    """How many shingles to sample from a set, and how many of them every linked set must have too.

    A linked set holds at least ``percent`` % of the shingles.  In any fixed
    order it therefore has k of those that come first, if k more are taken than
    may be missing.  The smallest linked set sets k for both.
    """
    least = F.ceil(sizes * percent / 100)
    extra = F.greatest(F.floor(sizes / SAMPLE_PART), F.lit(1))
    needed = F.greatest(F.floor(least / SAMPLE_PART), F.lit(1))
    return F.least(sizes, sizes - least + extra).cast("int"), needed.cast("int")


def _samples(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SMALL_SLICE_BYTES):
        shingles, sizes = shingle_sets(batch["text"])
        missing = sizes - -(-sizes * percent // 100)
        sampled = np.minimum(sizes, missing + np.maximum(sizes // SAMPLE_PART, 1))
        first = shingles[spans(np.cumsum(sizes) - sizes, sampled)]
        nodes = np.repeat(_set_hashes(shingles, sizes), sampled)
        yield pa.record_batch([pa.array(first), pa.array(nodes)], ["shingle", "node"])


def _linked(ids: np.ndarray, texts: pa.Array, percent: int) -> pa.Table:
    """Ties of every linked document of a region to the smallest one it is connected to."""
    shingles, sizes = shingle_sets(texts)
    starts = np.cumsum(sizes) - sizes
    places, holds = np.unique(shingles, return_inverse=True, return_counts=True)[1:]
    count = len(sizes)
    # The documents that hold a shingle, one shingle after the other.
    holders = np.repeat(np.arange(count, dtype=np.int32), sizes)[np.argsort(places, kind="stable")]
    first = np.cumsum(holds) - holds
    group = np.full(count, -1)
    left = np.arange(count)  # all documents without a group, and some that have got one since
    far = 1 - percent / 100 + 1e-9
    pivots = np.zeros((0, count))  # distances of all documents to the first few pivots
    member = np.zeros(len(holds), dtype=bool)

    for seed in np.argsort(ids, kind="stable"):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        waiting = [seed]
        while waiting:
            pivot = waiting.pop()
            own = places[starts[pivot] : starts[pivot] + sizes[pivot]]
            keep = len(pivots) < PIVOTS
            if keep:
                near = np.arange(count)
            else:
                # A linked document has at least one of these, as it may lack one fewer.
                lacking = len(own) - -(-len(own) * percent // 100)
                rarest = own[np.argsort(holds[own], kind="stable")[: lacking + 1]]
                if holds[rarest].sum() < len(left):
                    near = np.unique(holders[spans(first[rarest], holds[rarest])])
                    near = near[group[near] < 0]
                else:
                    near = left = left[group[left] < 0]
                # Linked documents are about equally far from every pivot.
                near = near[(np.abs(pivots[:, near] - pivots[:, pivot, None]) <= far).all(axis=0)]
            member[own] = True
            hits = member[places[spans(starts[near], sizes[near])]]
            member[own] = False
            shared = np.bincount(np.repeat(np.arange(len(near)), sizes[near]), hits, len(near)).astype(np.int64)
            union = sizes[near] + sizes[pivot] - shared
            if keep:
                pivots = np.vstack([pivots, 1 - shared / np.maximum(union, 1)])
            linked = near[(100 * shared >= percent * union) & (union > 0) & (group[near] < 0)]
            group[linked] = seed
            waiting += linked.tolist()
    tied = group != np.arange(count)
    return pa.table([pa.array(ids[tied]), pa.array(ids[group[tied]])], ["a", "b"])
