"""Score texts with a smoothed word-pair model that knows every pair of the training texts.

Words are lower-cased in A-Z and end with the text, which counts as a token.
The texts are cut into slices, and each slice asks for the counts of its
distinct words and word pairs.  Questions are dealt by hash into as many parts
as the corpus needs for a part to have about ``PART_KEYS``; a part adds up the
counts and answers every slice.  A slice asks only once for what it repeats,
so a very common word or pair gives no part more work than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.words import hash_words, slices, split_words
from tallyguard.workspace import new_run_dir

PART_KEYS = 1 << 21
#: How much of a word's probability comes from the word before it; the rest is its own frequency.
PAIR_WEIGHT = 0.75
END = "\n"  # no word holds white space
SLICES = (
    "slice long, train_tokens long, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, "
    "words binary, codes binary"
)
QUESTIONS = "slice long, part long, keys binary, counts binary"
ANSWERS = "slice long, part long, counts binary, vocabulary long"
SCORED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of every text, by a model of the texts that are not held out.

    ``docs`` has doc_id, text (null counts as empty) and held_out.  Returns for
    each row doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (each word on its own, counts raised by one) and
    score.  Null and repeated ids are kept as they are, other columns are
    ignored, and without training texts both scores are 0.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    docs.mapInArrow(_coded, SLICES).write.parquet(f"{folder}/slices")
    coded = spark.read.parquet(f"{folder}/slices")
    every, tokens = coded.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)), F.sum("train_tokens")).first()
    parts, tokens = 1 + (every or 0) // PART_KEYS, tokens or 0

    questions = coded.mapInArrow(lambda batches: _questions(batches, parts), QUESTIONS)
    questions.groupBy("part").applyInArrow(_answers, ANSWERS).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0

    def score(coded: pa.Table, answers: pa.Table) -> pa.Table:
        return _scores(coded.to_pylist()[0], answers.sort_by("part"), parts, tokens, vocabulary)

    return coded.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, SCORED)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts as one row each: the hashes of the distinct words, and each token's place there."""
    number = TaskContext.get().partitionId() << 36
    for batch in slices(batches):
        codes, words, counts = split_words(batch["text"], lower=True)
        codes = np.insert(codes.astype(np.int32), np.cumsum(counts), len(words))
        hashes = np.append(hash_words(words.to_pylist()), hash_words([END]))
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        row = [
            number,
            int((counts + 1)[~held_out].sum()),
            batch["doc_id"].to_pylist(),
            held_out.tolist(),
            (counts + 1).tolist(),
            hashes.tobytes(),
            pa.compress(codes.tobytes(), "zstd", asbytes=True),
        ]
        yield pa.RecordBatch.from_pylist([dict(zip(_names(SLICES), row))])
        number += 1


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word hashes of a slice, each token's place there and the same for the token before it."""
    hashes = np.frombuffer(row["words"], np.uint64)
    size = 4 * sum(row["n_tokens"])
    codes = np.frombuffer(pa.decompress(row["codes"], size, "zstd", asbytes=True), np.int32).astype(np.int64)
    return hashes, codes, np.concatenate([[len(hashes) - 1], codes[:-1]])  # every text follows an end


def _keys(hashes: np.ndarray, pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a slice's words (odd) and then its pairs (even), their order by part, and where parts begin."""
    before, word = np.divmod(pairs, len(hashes))
    mixed = (hashes[before] ^ (hashes[before] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[word]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = np.concatenate([hashes | np.uint64(1), mixed & ~np.uint64(1)])
    part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    return keys, np.argsort(part, kind="stable"), np.searchsorted(np.sort(part), np.arange(parts + 1))


def _questions(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            hashes, codes, before = _tokens(row)
            training = np.repeat(~np.array(row["held_out"]), row["n_tokens"])
            pairs, place = np.unique(before * len(hashes) + codes, return_inverse=True)
            keys, order, bounds = _keys(hashes, pairs, parts)
            counts = np.concatenate([np.bincount(codes, training, len(hashes)), np.bincount(place, training)])
            keys, counts = keys[order], counts[order].astype(np.int32)
            spans = [(part, *bounds[part : part + 2]) for part in range(parts)]
            columns = [
                pa.array([row["slice"]] * parts, pa.int64()),
                pa.array(range(parts), pa.int64()),
                pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
                pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary()),
            ]
            yield pa.record_batch(columns, _names(QUESTIONS))


def _answers(part: pa.Table) -> pa.Table:
    """For each slice, how often its keys occur in the training texts of all slices."""
    keys = np.frombuffer(b"".join(part["keys"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.int32)
    distinct, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, counts, len(distinct)).astype(np.int64)
    words = int(((distinct & np.uint64(1) == 1) & (total > 0)).sum())
    ends = np.cumsum([len(k) // 8 for k in part["keys"].to_pylist()])
    answers = [a.tobytes() for a in np.split(total[place], ends[:-1])]
    columns = [part["slice"], part["part"], pa.array(answers, pa.binary()), pa.array([words] + [0] * (len(ends) - 1))]
    return pa.table(columns, _names(ANSWERS))


def _scores(row: dict, answers: pa.Table, parts: int, tokens: int, vocabulary: int) -> pa.Table:
    hashes, codes, before = _tokens(row)
    pairs, place = np.unique(before * len(hashes) + codes, return_inverse=True)
    keys, order, _ = _keys(hashes, pairs, parts)
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.int64)
    words, together = counts[: len(hashes)], counts[len(hashes) :]

    alone = (words + 1) / (tokens + vocabulary + 1)
    first, second = np.divmod(pairs, len(hashes))
    # After a word that training never saw, only the next word's own frequency counts.
    weight = np.where(words[first] > 0, PAIR_WEIGHT, 0.0)
    chance = (1 - weight) * alone[second] + weight * together / np.maximum(words[first], 1)
    size = len(row["n_tokens"])
    owner = np.repeat(np.arange(size), row["n_tokens"])
    columns = [
        pa.array(row["doc_id"], pa.int64()),
        pa.array(row["held_out"], pa.bool_()),
        pa.array(row["n_tokens"], pa.int64()),
        pa.array(np.bincount(owner, (words > 0)[codes], size).astype(np.int64)),
        pa.array(np.full(size, tokens)),
        pa.array(np.bincount(owner, np.log10(alone)[codes], size)),
        pa.array(np.bincount(owner, np.log10(chance)[place], size)),
    ]
    return pa.table(columns, _names(SCORED))
