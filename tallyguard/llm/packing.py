"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyguard.llm.words import slices, spans, split_words
from tallyguard.workspace import new_run_dir

OPEN_WINDOWS = 64
MOST_PADDING = 16
BATCH_ROWS = 2_000
BATCH_WORDS = 20_000
JOINED_WORDS = 500
MARKS = frozenset(",.;:!?")
KNOWN_WORDS = 300_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
DDL = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place the tokens in sequences with little padding.

    Each task keeps ``OPEN_WINDOWS`` windows open.  A document goes to the window
    it fills best; when it fits none, the fullest window is emitted, topped up
    with the document's first tokens if it would waste more than
    ``MOST_PADDING``.  Windows that a task leaves open are packed again by ever
    fewer tasks, and the last one joins what remains, so that one sequence at
    most is padded by more than that.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset.  A document ends with ``end_id``, so a null or empty text is the
    single token ``end_id``.  Null or repeated ids do no harm, each row is a
    document of its own; other columns are ignored and an empty table gives no
    pieces.

    The tokenizer must treat white space as a boundary and drop it, since each
    distinct word of a batch is tokenized once.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")

    def tokenize_and_pack(batches):
        encoder = word_encoder(tokenizer_file)
        packer = Packer(sequence_length, 0)
        for batch in slices(batches):
            doc_ids = batch["doc_id"].to_pylist()
            for doc_id, ids in zip(doc_ids, token_ids(batch["text"], encoder, end_id)):
                packer.place(doc_id, 0, ids, len(ids))
            yield from packer.batches(BATCH_ROWS)
        packer.close()
        yield from packer.batches(1)

    def pack_again(level, last):
        def pack(batches):
            packer = Packer(sequence_length, level)
            for batch in batches:
                columns = [batch[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")]
                for doc_id, start, ids, doc_tokens in zip(*columns):
                    ids = np.frombuffer(ids, "<u4")
                    (packer.append if last else packer.place)(doc_id, start, ids, doc_tokens)
                yield from packer.batches(BATCH_ROWS)
            packer.close(last)
            yield from packer.batches(1)

        return pack

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = texts.mapInArrow(tokenize_and_pack, DDL)
    level, done = 0, []
    while True:
        packed.write.parquet(f"{folder}/{level}")
        written = spark.read.parquet(f"{folder}/{level}")
        done.append(written.where("sequence_id IS NOT NULL"))
        left = written.where("sequence_id IS NULL")
        tokens = left.agg(F.sum("length")).first()[0]
        if not tokens:
            break
        # A task takes what about 16 to 32 tasks have left open.
        tasks = 1 + tokens // (16 * OPEN_WINDOWS * sequence_length)
        level += 1
        packed = left.coalesce(tasks).mapInArrow(pack_again(level, tasks == 1), DDL)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


class WordEncoder:
    """Token ids of single words, as bytes; remembers the words it met lately."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        #: Which ids end a run of letters, in vocabularies that mark them.
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:  # words in use move on from the older ones
            self.known, self.older = {}, self.known
        fresh = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in fresh if w in self.older)
        new = [w for w in fresh if w not in self.older]
        plain = [(w, runs) for w in new if (runs := self._runs(w))]
        for i in range(0, len(plain), JOINED_WORDS):
            self._encode_together(*zip(*plain[i : i + JOINED_WORDS]))
        self._encode_each([w for w in new if w not in self.known])
        return [self.known[w] for w in words]

    @staticmethod
    def _runs(word: str) -> int:
        """1 for a word of letters, 2 if one mark follows them, 0 for all other words."""
        if word.isalpha():
            return 1
        return 2 if word[-1] in MARKS and word[:-1].isalpha() else 0

    def _encode_together(self, words: tuple[str, ...], runs: tuple[int, ...]) -> None:
        """Encode words as one text, which is faster, if the ends of their runs tell them apart."""
        encoded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, "<u4")
        ends, last = np.flatnonzero(self.closing[ids]) + 1, np.cumsum(runs)
        if len(ends) == last[-1] and ends[-1] == len(ids):
            data, ends = ids.tobytes(), (4 * ends[last - 1]).tolist()
            self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def _encode_each(self, words: list[str]) -> None:
        for i in range(0, len(words), BATCH_WORDS):  # encodings take far more memory than their ids
            some = words[i : i + BATCH_WORDS]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, encoded))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(tokenizer_file)


def token_ids(texts: pa.Array, encoder: WordEncoder, end_id: int) -> list[np.ndarray]:
    """The token ids of each text, with ``end_id`` behind them."""
    codes, words, counts = split_words(texts)
    each = [*encoder.encode(words.to_pylist()), array("I", [end_id]).tobytes()]
    lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
    vocabulary = np.frombuffer(b"".join(each), "<u4")
    ends = np.cumsum(counts)
    codes = np.insert(codes.astype(np.int64), ends, len(words))
    lengths_here = lengths[codes]
    ids = vocabulary[spans((np.cumsum(lengths) - lengths)[codes], lengths_here)]
    return np.split(ids, np.cumsum(lengths_here)[ends + np.arange(len(ends))][:-1])


class Packer:
    """A fixed number of open windows, and the pieces that are ready to be written."""

    def __init__(self, size: int, level: int):
        self.size = size
        # Tasks of all levels number their sequences apart from each other.
        self.next_sequence = level << 56 | TaskContext.get().partitionId() << 32
        self.free: list[tuple[int, int]] = []  # (free tokens, window), fullest first
        self.windows: dict[int, list[tuple]] = {}
        self.opened = 0
        self.ready: list[tuple] = []

    def place(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids):
            if len(ids) >= self.size:
                piece, ids = ids[: self.size], ids[self.size :]
                self._emit([(doc_id, start, piece, doc_tokens)])
                start += self.size
                continue
            at = bisect_left(self.free, (len(ids), -1))
            if at == len(self.free):
                if len(self.free) < OPEN_WINDOWS:
                    self.opened += 1
                    self.windows[self.opened] = []
                    self.free.append((self.size, self.opened))
                    continue
                room, window = self.free[0]
                if room <= MOST_PADDING:
                    self.free.pop(0)
                    self._emit(self.windows.pop(window))
                    continue
                at, take = 0, room
            else:
                take = len(ids)
            room, window = self.free.pop(at)
            self.windows[window].append((doc_id, start, ids[:take], doc_tokens))
            if room == take:
                self._emit(self.windows.pop(window))
            else:
                insort(self.free, (room - take, window))
            start, ids = start + take, ids[take:]

    def append(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        """Fill one window after the other, cutting documents at their ends."""
        while len(ids):
            if not self.free:
                self.windows[0], self.free = [], [(self.size, 0)]
            take = min(self.free[0][0], len(ids))
            self.windows[0].append((doc_id, start, ids[:take], doc_tokens))
            self.free = [(self.free[0][0] - take, 0)]
            if not self.free[0][0]:
                self._emit(self.windows.pop(0))
                self.free = []
            start, ids = start + take, ids[take:]

    def close(self, last: bool = False) -> None:
        """Emit the windows that are full enough, or all; hand on the pieces of the others."""
        for room, window in self.free:
            pieces = self.windows.pop(window)
            if last or room <= MOST_PADDING:
                self._emit(pieces)
            else:
                self.ready += [(d, s, len(i), i.tobytes(), n, None, None) for d, s, i, n in pieces]
        self.free = []

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.ready) >= least:
            for i in range(0, len(self.ready), BATCH_ROWS):
                rows = zip(*self.ready[i : i + BATCH_ROWS])
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(rows, PIECES)], schema=PIECES)
            self.ready = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.ready.append(
                (doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_sequence, offset)
            )
            offset += len(ids)
        self.next_sequence += 1
