"""Split texts into words, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
#: For work whose arrays take up to 80 times as much memory as the texts.
SMALL_SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the column text of a slice takes about ``size`` bytes (or is one text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array, *, lower: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of the texts as codes, the distinct words, and how many words each text has.

    Words are what lies between spaces and the characters U+0009 to U+000D; a
    null text has none.  ``lower`` turns A-Z into a-z and leaves all else.
    """
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = pc.list_flatten(split)
    owner = pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    coded = words.filter(filled).dictionary_encode()
    return (
        coded.indices.to_numpy(),
        coded.dictionary,
        np.bincount(owner, minlength=len(texts)),
    )


def hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after the other."""
    begin = np.cumsum(lengths) - lengths
    return np.repeat(starts - begin, lengths) + np.arange(lengths.sum())
