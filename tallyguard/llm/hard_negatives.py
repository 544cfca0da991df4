"""Mine hard negatives: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.workspace import new_run_dir

#: Most rows, about, of either side in one task's block of products.
BLOCK_ROWS = 8192
#: Labels are dealt into so many groups for the search for positives.
LABEL_GROUPS = 64
#: Anchors whose products are held at once.
SLICE_ROWS = 256
#: Doubles hold whole numbers below 2**53 exactly.
EXACT_BITS = 53
#: Candidates that share a number where sums outgrow doubles.
WIDE_FIELDS = 16
LONGEST = 2**63 - 1


def mine(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int,
    negatives: int,
    least_percent: int,
    most_percent: int,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has vec_id, label and vector (an array of whole numbers, as
    doubles); ``anchors`` has the vec_id of those to mine for.  A score is the
    inner product with the anchor's vector.  Its positives are the
    ``positives`` highest-scoring other rows of its label.  The negatives of a
    positive are the ``negatives`` highest-scoring rows of other labels whose
    score is at least ``least_percent`` and at most ``most_percent`` of the
    positive's.  Equal scores go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null id, label or vector or a component
    that is null, NaN or infinite take no part; vectors of different dimensions
    have no score; of rows that share a vec_id the smallest counts, by label
    and then vector; scores beyond a long count as the nearest long.  Other
    columns are ignored, and empty tables give no rows.

    Rows meet in blocks of bounded size: every candidate is compared with every
    anchor, and what leaves a block is the best few of each anchor.
    """
    folder = new_run_dir(vectors.sparkSession, "negatives")
    finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    )
    (
        vectors.select(F.col("vec_id").cast("long"), "label", F.col("vector").cast("array<double>"))
        .dropna()
        .where(finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("vec_id", F.hash("row.label").alias("label_hash"), "row.*", F.size("row.vector").alias("dimension"))
        .write.parquet(folder)
    )
    stored, again = (vectors.sparkSession.read.parquet(folder) for _ in range(2))
    chosen = again.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    parts, blocks = (1 + df.count() // BLOCK_ROWS for df in (stored, chosen))
    spread = F.xxhash64("vec_id")
    part, block = F.pmod(spread, F.lit(parts)), F.pmod(spread, F.lit(blocks))

    def all_of(number: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    candidates = stored.withColumn("part", part).withColumn("block", all_of(blocks))
    asked = chosen.withColumn("block", block)
    group = F.pmod("label_hash", F.lit(LABEL_GROUPS))

    def positives_of(asked: pa.Table, others: pa.Table) -> pa.Table:
        return _positives(asked, others, positives)

    found = (
        asked.withColumns({"part": all_of(parts), "group": group})
        .groupBy("dimension", "group", "part", "block")
        .cogroup(candidates.withColumn("group", group).groupBy("dimension", "group", "part", "block"))
        .applyInArrow(positives_of, "anchor_id long, positive_id long, score long")
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    matched = (
        found.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("scores"))
    )

    def negatives_of(asked: pa.Table, others: pa.Table) -> pa.Table:
        return _negatives(asked, others, negatives, least_percent, most_percent)

    hard = (
        asked.join(matched, "vec_id")
        .withColumn("part", all_of(parts))
        .groupBy("dimension", "part", "block")
        .cogroup(candidates.groupBy("dimension", "part", "block"))
        .applyInArrow(
            negatives_of,
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of whole numbers, exactly, several per multiplication.

    The components of a few candidates, raised so that none is negative, become
    the fields of one wide number.  An anchor's component is multiplied with
    that number once for all of them, and the fields of the sum are the scores.
    A field is wide enough for any sum, so none runs into the next.  Numbers
    that doubles hold exactly are multiplied as doubles, others as unbounded
    integers; scores beyond a long become the nearest long.
    """
    if max(np.abs(m).max(initial=0) for m in (anchors, candidates)) >= 2.0 ** (EXACT_BITS // 2):
        anchors, candidates = _integers(anchors), _integers(candidates)
    raised = max(0, -int(candidates.min(initial=0)))
    reach = int(np.abs(anchors).sum(axis=1).max(initial=0)) * (int(candidates.max(initial=0)) + raised) + 1
    width = (2 * reach).bit_length()
    fields = EXACT_BITS // width
    if not fields:
        anchors, candidates, fields = _integers(anchors), _integers(candidates), WIDE_FIELDS
    exact = object if anchors.dtype == object else np.int64
    rows = len(candidates)
    padded = np.zeros((-(-rows // fields) * fields, candidates.shape[1]), dtype=anchors.dtype)
    padded[:rows] = candidates + raised
    packed = sum(padded[f::fields] * (1 << f * width) for f in range(fields))
    offset = reach * sum(1 << f * width for f in range(fields))
    products = (anchors @ packed.T + offset).astype(exact)
    scores = np.empty((len(anchors), len(padded)), dtype=exact)
    for f in range(fields):
        scores[:, f::fields] = (products >> f * width) & ((1 << width) - 1)
    scores = scores[:, :rows] - (anchors.sum(axis=1).astype(exact) * raised + reach)[:, None]
    return scores if exact is np.int64 else np.clip(scores, -LONGEST - 1, LONGEST).astype(np.int64)


def _integers(matrix: np.ndarray) -> np.ndarray:
    return np.array([int(x) for x in matrix.flat], dtype=object).reshape(matrix.shape)


def _matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows.num_rows, rows["dimension"][0].as_py())


def _scored(anchors: pa.Table, candidates: pa.Table):
    """For each anchor: its place, its scores with all candidates, which share its label, and their ids (ascending)."""
    if not anchors.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    labels = pa.chunked_array(anchors["label"].chunks + candidates["label"].chunks)
    codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    own, others = codes[: anchors.num_rows], codes[anchors.num_rows :]
    ids, asked, matrix = candidates["vec_id"].to_numpy(), _matrix(anchors), _matrix(candidates)
    for start in range(0, len(asked), SLICE_ROWS):
        for i, scores in enumerate(packed_products(asked[start : start + SLICE_ROWS], matrix), start):
            yield i, scores, others == own[i], ids


def _falling(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``at`` by falling score; ids ascend with the place, so ties keep their order."""
    return at[np.argsort(~scores[at], kind="stable")]


def _positives(anchors: pa.Table, candidates: pa.Table, most: int) -> pa.Table:
    found, anchor_ids = [], anchors["vec_id"].to_numpy()
    for i, scores, same_label, ids in _scored(anchors, candidates):
        at = _falling(scores, np.flatnonzero(same_label & (ids != anchor_ids[i])))[:most]
        found.append((np.full(len(at), anchor_ids[i]), ids[at], scores[at]))
    return _table(found, ["anchor_id", "positive_id", "score"])


def _negatives(
    anchors: pa.Table, candidates: pa.Table, most: int, least_percent: int, most_percent: int
) -> pa.Table:
    found, anchor_ids = [], anchors["vec_id"].to_numpy()
    positives = [
        # The least and the most that a negative of this positive may score.
        [(p, s, max(-(-least_percent * s // 100), -LONGEST), min(most_percent * s // 100, LONGEST))
         for p, s in zip(*pair)]
        for pair in zip(anchors["positive_ids"].to_pylist(), anchors["scores"].to_pylist())
    ]
    for i, scores, same_label, ids in _scored(anchors, candidates):
        low, high = min(p[2] for p in positives[i]), max(p[3] for p in positives[i])
        at = _falling(scores, np.flatnonzero((scores >= low) & (scores <= high) & ~same_label))
        order = ~scores[at]
        for positive_id, score, low, high in positives[i]:
            first, last = np.searchsorted(order, ~high), np.searchsorted(order, ~low, side="right")
            near = at[first : min(last, first + most)]
            same = (np.full(len(near), x) for x in (anchor_ids[i], positive_id, score))
            found.append((*same, ids[near], scores[near]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)
