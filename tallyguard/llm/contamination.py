"""Find benchmark passages in documents, exact or with a few edits, by shared q-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.words import SMALL_SLICE_BYTES, slices, spans

Q = 8  # bytes of a gram, so that one fits a machine word
BLOCK_BYTES = 4 << 20
#: Items are also searched in pieces of a third of their length, within these bounds.
LEAST_PIECE = 48
MOST_PIECE = 160
BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
FOUND = "doc_id long, item_id long, start long, end long, edits long"


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, most_edits: float = 0.1, least_bytes: int = 2 * Q
) -> DataFrame:
    """Where documents contain a benchmark text or a long part of it, give or take a few edits.

    Texts are compared as UTF-8 bytes, in lower case and any white space as a
    space.  A passage may differ from the item in ``most_edits`` of the item's
    bytes, inserted, deleted or changed.  An alignment with so few edits keeps
    a known number of the item's q-grams within a narrow band of diagonals;
    only bands with that many are aligned.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, item_id, start and end (in characters) and edits, one row for each
    passage.  Copied parts of an item count too: half of it, or 240 bytes of a
    long one, always hold one of the overlapping pieces that are searched like
    items of their own, with slightly fewer edits.  Items below ``least_bytes``, too short to share a gram
    after an edit, must be there exactly and as whole words.  Null and blank
    texts are left out; repeated rows and null ids count like others.  The
    benchmark is broadcast in blocks of about ``BLOCK_BYTES``, one pass each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    return reduce(
        DataFrame.unionByName,
        [
            texts.mapInArrow(lambda batches, index=index: _search(batches, index.value), FOUND)
            for index in _indexes(benchmark, most_edits, least_bytes)
        ],
    )


def without_passages(
    docs: DataFrame, benchmark: DataFrame, *, most_edits: float = 0.1, least_bytes: int = 2 * Q
) -> DataFrame:
    """The rows of ``docs`` in which ``find_passages`` finds nothing, with all their columns."""
    for index in _indexes(benchmark, most_edits, least_bytes):
        docs = docs.where(_is_clean(F.col("text"), index))
    return docs


def _is_clean(texts: Column, index: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def clean(rows: pa.Array) -> pa.Array:
        batch = pa.record_batch([rows.fill_null("")], ["text"])
        found = []
        for part in slices(iter([batch]), SMALL_SLICE_BYTES):
            leaks = {passage[0] for passage in _passages(_folded(part["text"]), index.value)}
            found += [i not in leaks for i in range(part.num_rows)]
        return pa.array(found, pa.bool_())

    return clean(texts)


def _indexes(benchmark: DataFrame, most_edits: float, least_bytes: int) -> list[Broadcast]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    return [
        benchmark.sparkSession.sparkContext.broadcast(
            GramIndex.build(
                items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect(),
                most_edits,
                max(least_bytes, 2 * Q),
            )
        )
        for block in range(blocks)
    ]


@dataclass(frozen=True)
class GramIndex:
    """All q-grams of the items and their pieces, sorted, with where they stand."""

    ids: list
    texts: list[bytes]  # the long items, then their pieces
    pieces: list[tuple[int, int]]  # the item of each piece and where it begins there
    short: dict[bytes, list[int]]  # short items by their text
    edits: np.ndarray  # how many an item allows
    needed: np.ndarray  # how many grams an alignment with so many edits keeps
    grams: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    place: np.ndarray
    marked: np.ndarray  # by a short hash, which grams occur at all

    @classmethod
    def build(cls, rows: list, most_edits: float, least_bytes: int) -> GramIndex:
        folded = _folded(pa.array([r.text for r in rows], pa.string()))
        order = sorted(range(len(rows)), key=lambda i: len(folded[i]) < least_bytes)
        ids, folded = [rows[i].item_id for i in order], [folded[i] for i in order]
        texts = [t for t in folded if len(t) >= least_bytes]
        short = defaultdict(list)
        for i in range(len(texts), len(folded)):
            if folded[i].strip():
                short[folded[i].strip()].append(i)
        pieces = [(i, start) for i, t in enumerate(texts) for start in _piece_starts(len(t))]
        texts += [texts[i][start : start + _piece_size(len(texts[i]))] for i, start in pieces]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        edits = np.minimum((sizes * most_edits).astype(np.int64), (sizes - Q) // Q)
        # A piece keeps a quarter of its grams at least, as less would tell it from little else.
        part = np.arange(len(texts)) >= len(texts) - len(pieces)
        edits[part] = np.minimum(edits, 3 * (sizes - Q + 1) // (4 * Q))[part]
        parts = [_grams(t) for t in texts]
        grams = np.concatenate([np.zeros(0, np.uint64), *parts])
        lengths = np.array([len(p) for p in parts], dtype=np.int64)
        order = np.argsort(grams, kind="stable")
        distinct, starts = np.unique(grams[order], return_index=True)
        marked = np.zeros(1 << 22, dtype=bool)
        marked[_short(distinct)] = True
        return cls(
            ids,
            texts,
            pieces,
            dict(short),
            edits,
            sizes - Q + 1 - Q * edits,
            distinct,
            np.append(starts, len(grams)),
            np.repeat(np.arange(len(texts)), lengths)[order],
            spans(np.zeros(len(texts), np.int64), lengths)[order],
            marked,
        )


def _piece_size(size: int) -> int:
    return min(max(size // 3, LEAST_PIECE), MOST_PIECE)


def _piece_starts(size: int) -> list[int]:
    """Where the pieces of an item begin: each halfway through the last one, up to the item's end."""
    piece = _piece_size(size)
    return [min(start, size - piece) for start in range(0, size - piece + piece // 2, piece // 2)] if size > piece else []


def _folded(texts: pa.Array) -> list[bytes]:
    """Lower-cased character by character, so that characters keep their places."""
    return [t.translate(BLANKS) for t in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()]


def _grams(data: bytes) -> np.ndarray:
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", data, strides=(1,)).copy()


def _short(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def _search(batches: Iterator[pa.RecordBatch], index: GramIndex) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SMALL_SLICE_BYTES):
        texts = _folded(batch["text"])
        found = []
        for doc, item, start, end, edits in _passages(texts, index):
            before = len(texts[doc][:start].decode(errors="ignore"))
            size = len(texts[doc][start:end].decode(errors="ignore"))
            found.append((batch["doc_id"][doc].as_py(), index.ids[item], before, before + size, edits))
        if found:
            names = [field.split()[0] for field in FOUND.split(", ")]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names)


def _passages(texts: list[bytes], index: GramIndex) -> list[tuple]:
    """(text, item, start, end, edits) of every passage, in bytes."""
    found, parts = _short_items(texts, index), defaultdict(list)
    whole, items = defaultdict(list), len(index.texts) - len(index.pieces)
    for doc, which, start, end, edits in _matches(texts, index):
        if which < items:
            found.append((doc, which, start, end, edits))
            whole[doc, which].append((start, end))
        else:
            item, place = index.pieces[which - items]
            parts[doc, item].append((start, end, place, place + len(index.texts[which]), edits))
    for (doc, item), hits in parts.items():
        runs: list[tuple] = []
        for hit in sorted(hits):
            if any(hit[0] < end and start < hit[1] for start, end in whole[doc, item]):
                continue
            last = runs[-1] if runs else None
            if last and hit[0] <= last[1] and last[2] < hit[2] <= last[3]:
                runs[-1] = (last[0], max(last[1], hit[1]), last[2], max(last[3], hit[3]), last[4] + hit[4])
            else:
                runs.append(hit)
        found += [(doc, item, *_extended(texts[doc], index.texts[item], *run)) for run in runs]
    return found


def _extended(text: bytes, item: bytes, start: int, end: int, first: int, last: int, edits: int) -> tuple:
    """Start, end and edits of a copied part, as far as text and item go on alike."""
    while start and first and text[start - 1] == item[first - 1]:
        start, first = start - 1, first - 1
    while end < len(text) and last < len(item) and text[end] == item[last]:
        end, last = end + 1, last + 1
    # Pieces overlap, so their edits may have been counted twice.
    match = align(item[first:last], text[start:end], edits)
    return (start + match[0], start + match[1], match[2]) if match else (start, end, edits)


def _short_items(texts: list[bytes], index: GramIndex) -> list[tuple]:
    """The exact places of short items, as whole words."""
    if not index.short:
        return []
    data = b"\0".join([b"", *texts, b""])
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    grams, found = _grams(data + bytes(Q)), []
    for size in sorted(set(map(len, index.short))):
        mask = np.uint64(2 ** (8 * min(size, Q)) - 1)
        heads = [int.from_bytes(t[:Q], "little") for t in index.short if len(t) == size]
        for at in np.flatnonzero(np.isin(grams & mask, np.array(heads, np.uint64))).tolist():
            items = index.short.get(data[at : at + size], [])
            if items and not (_in_word(data[at - 1]) or _in_word(data[at + size])):
                doc = int(np.searchsorted(bounds, at, side="right")) - 1
                start = at - int(bounds[doc])
                found += [(doc, item, start, start + size, 0) for item in items]
    return found


def _in_word(char: int) -> bool:
    return char >= 128 or chr(char).isalnum()


def _matches(texts: list[bytes], index: GramIndex) -> list[tuple]:
    """(text, number in ``index.texts``, start, end, edits) wherever a text of the index stands."""
    data = b"\0".join(texts)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    grams = _grams(data)
    at = np.flatnonzero(index.marked[_short(grams)])
    if not len(at) or not len(index.grams):
        return []
    entry = np.searchsorted(index.grams, grams[at])
    entry[entry == len(index.grams)] = 0
    same = index.grams[entry] == grams[at]
    at, entry = at[same], entry[same]
    times = index.starts[entry + 1] - index.starts[entry]
    hits = spans(index.starts[entry], times)
    item = index.item[hits]
    # Bands are twice as wide as an alignment can stray, and each begins halfway through the last.
    longest = max(map(len, index.texts))
    half = index.edits[item] + 1
    band = (np.repeat(at, times) - index.place[hits] + longest) // half
    width = (len(data) + longest) + 2
    keys, counts = np.unique(item * width + band, return_counts=True)
    # A band holds the hits of two halves, so both the halves' own numbers count.
    after = np.searchsorted(keys, keys + 1)
    after[after == len(keys)] = 0
    following = np.where(keys[after] == keys + 1, counts[after], 0)
    before = np.searchsorted(keys, keys - 1)
    alone = keys[np.minimum(before, len(keys) - 1)] != keys - 1
    starts = np.concatenate([keys, keys[alone] - 1])
    held = np.concatenate([counts + following, counts[alone]])
    found, items = defaultdict(list), len(index.texts) - len(index.pieces)
    for key in np.sort(starts[held >= index.needed[starts // width]]):
        which, band = divmod(int(key), width)
        pattern, allowed = index.texts[which], int(index.edits[which])
        first = band * (allowed + 1) - longest
        middle = min(max(first + allowed + len(pattern) // 2, 0), len(data) - 1)
        doc = int(np.searchsorted(bounds, middle, side="right")) - 1
        low, high = max(first, int(bounds[doc])), int(bounds[doc + 1]) - 1
        region = data[low : min(high, first + 2 * (allowed + 1) + len(pattern) + allowed)]
        if which >= items:
            # Where the whole item was found, its pieces add nothing.
            item, place = index.pieces[which - items]
            around = low - int(bounds[doc]), low - int(bounds[doc]) + len(region)
            if any(around[0] < end and start < around[1] for _, _, start, end, _ in found.get((doc, item), ())):
                continue
        # Repeated words give many hits for few grams, so the grams themselves are counted too.
        match = align(pattern, region, allowed) if _shared(pattern, region) >= index.needed[which] else None
        if match:
            start, end, edits = match
            start, end = low + start - int(bounds[doc]), low + end - int(bounds[doc])
            # Neighbouring bands find the same passage; copies side by side begin further apart.
            last = found[doc, which][-1:]
            if not last or abs(start - last[0][2]) > len(pattern) // 2:
                found[doc, which].append((doc, which, start, end, edits))
    return [passage for passages in found.values() for passage in passages]


def _shared(pattern: bytes, region: bytes) -> int:
    """How many grams of the pattern the region has too."""
    there = {region[i : i + Q] for i in range(len(region) - Q + 1)}
    return sum(pattern[i : i + Q] in there for i in range(len(pattern) - Q + 1))


def align(pattern: bytes, text: bytes, allowed: int) -> tuple[int, int, int] | None:
    """Where ``text`` holds the pattern with the fewest edits: start, end and edits.

    None if that takes more than ``allowed``.  Only alignments that stray from
    their first diagonal by ``allowed`` at most are looked at.
    """
    start = text.find(pattern)
    if start >= 0:
        return start, start + len(pattern), 0
    end, edits = _banded(pattern, text, allowed, anchored=False)
    if edits > allowed:
        return None
    back, _ = _banded(pattern[::-1], text[:end][::-1], allowed, anchored=True)
    return end - back, end, edits


def _banded(pattern: bytes, text: bytes, allowed: int, *, anchored: bool) -> tuple[int, int]:
    """The end of the best alignment and its edits; an anchored one starts where the text does."""
    size = len(pattern)
    # Diagonals from `allowed` before the text's start to where the pattern passes its end.
    width = (allowed if anchored else max(0, len(text) - size)) + 2 * allowed + 1
    padded = np.frombuffer(b"\0" * allowed + text + b"\0" * (size + width), np.uint8)
    steps = np.arange(width)
    cost = np.abs(steps - allowed) if anchored else np.zeros(width, np.int64)
    if anchored:
        cost = np.where(steps < allowed, size, cost)
    else:
        cost[:allowed] = allowed - steps[:allowed]
    for i, char in enumerate(np.frombuffer(pattern, np.uint8)):
        changed = cost + (padded[i : i + width] != char)
        changed[:-1] = np.minimum(changed[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(changed - steps) + steps
    ends = steps - allowed + size
    cost = np.where((ends >= 0) & (ends <= len(text)), cost, size)
    best = int(np.argmin(cost))
    return int(ends[best]), int(cost[best])
