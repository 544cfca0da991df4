"""Score the quality of texts with a regularised quadratic discriminant.

Every text becomes a few transformed statistics.  Each class of labelled texts
is a normal distribution over them, with a covariance shrunk towards the shared
one and towards a sphere; the score compares the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.words import SMALL_SLICE_BYTES, slices, split_words

STATISTICS = (
    "size",
    "capitals",
    "symbols",
    "bare_words",
    "repeats",
    "variety",
    "word_length",
    "sentence_marks",
    "digits",
    "lines",
)
#: Added to what a share is taken of, so that one odd word decides no short text.
SHORT = 20
SENTENCE_MARKS = b".,;:?!'\"()-"


def statistics(docs: DataFrame) -> DataFrame:
    """Add the array ``statistics`` to the columns id and text; a null text counts as empty."""

    def measure(batches):
        for batch in slices(batches, SMALL_SLICE_BYTES):
            values = text_statistics(batch["text"])
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            yield pa.record_batch([batch["id"], rows.cast(pa.list_(pa.float64()))], ["id", "statistics"])

    return docs.select("id", "text").mapInArrow(measure, "id long, statistics array<double>")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text, in the order of ``STATISTICS``; shares enter as their square roots."""
    bytes_used = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in _utf8(texts)]
    ).reshape(-1, 256)
    codes, words, counts = split_words(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    pairs = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][pairs], minlength=len(counts))
    distinct = np.unique(owner * (len(words) + 1) + codes) // (len(words) + 1)
    variety = np.bincount(distinct, minlength=len(counts))

    def words_like(pattern: str) -> np.ndarray:
        found = pc.match_substring_regex(words.cast(pa.string()), pattern)
        return np.bincount(owner, found.to_numpy(zero_copy_only=False)[codes], len(counts))


    def used(chars: bytes) -> np.ndarray:
        return bytes_used[:, list(chars)].sum(axis=1)

    letters, digits = used(ascii_letters.encode()), used(b"0123456789")
    marks, blank = used(SENTENCE_MARKS), used(b" \t\n\v\f\r")
    total = bytes_used.sum(axis=1)
    other = bytes_used[:, :128].sum(axis=1) - letters - digits - marks - blank

    def root_share(part, whole):
        return np.sqrt(part / (whole + SHORT))

    return np.column_stack(
        [
            np.log1p(counts),
            root_share(words_like(r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$"), counts),
            root_share(other, total),
            root_share(words_like(r"^[^\pL\pN]*$"), counts),
            root_share(repeats, counts),
            np.log1p(variety) / np.log1p(np.maximum(counts, 1)),
            np.log1p((total - blank) / np.maximum(counts, 1)),
            root_share(marks, total),
            root_share(digits, total),
            root_share(used(b"\n"), counts),
        ]
    )


def _utf8(texts: pa.Array) -> list[bytes]:
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions, each kept as its mean and the inverse Cholesky factor."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        density = [
            offset - np.square((values - mean) @ factor.T).sum(axis=1) / 2
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, *, to_shared: float = 0.2, to_sphere: float = 0.02) -> Discriminant:
    """Fit to all rows of ``labelled`` (label 0 or 1, statistics); rows with nulls are left out.

    Tasks add up the moments of their rows, so only one small matrix for each
    """

    def moments(batches):
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            if not len(labels):
                continue
            values = np.vstack(batch["statistics"].to_numpy(zero_copy_only=False))
            values = np.column_stack([np.ones(len(values)), values])
            for label in (0, 1):
                own = values[labels == label]
                yield pa.record_batch([pa.array([label]), pa.array([(own.T @ own).ravel().tolist()])], ["label", "products"])

    cells = (
        labelled.select(F.col("label").cast("long"), "statistics")
        .dropna()
        .mapInArrow(moments, "label long, products array<double>")
        .select("label", F.posexplode("products").alias("cell", "value"))
        .groupBy("label", "cell")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    width = len(STATISTICS) + 1
    products = np.zeros((2, width * width))
    for label, cell, value in cells:
        products[label, cell] = value
    products = products.reshape(2, width, width)
    counts = products[:, 0, 0]
    if not counts.all():
        same = np.zeros((2, len(STATISTICS)))
        return Discriminant(same, np.zeros((2, *[len(STATISTICS)] * 2)), np.log((counts + 1) / (counts.sum() + 2)))
    means = products[:, 0, 1:] / counts[:, None]
    within = products[:, 1:, 1:] / counts[:, None, None] - np.einsum("ki,kj->kij", means, means)
    shared = np.tensordot(counts, within, 1) / counts.sum()
    scale = np.diag(np.maximum(np.diag(shared), 1e-6))
    shrunk = (1 - to_shared - to_sphere) * within + to_shared * shared + to_sphere * scale
    factors = np.linalg.inv(np.linalg.cholesky(shrunk))
    logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, factors, logs + np.log(counts / counts.sum()))


def score_statistics(model: Discriminant, values: Column) -> Column:
    """The model's probability of class 1 for a column of statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack(rows)) if len(rows) else [], dtype=float)

    return score(values)


def score_texts(model: Discriminant, texts: Column) -> Column:
    """The model's probability of class 1 for a column of texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(rows, pa.string(), from_pandas=True)], ["text"])
        parts = [model.score(text_statistics(part["text"])) for part in slices(iter([batch]), SMALL_SLICE_BYTES)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return score(texts)
