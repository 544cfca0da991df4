"""Write crawled pages as WARC archives and read them back.

Archives are deterministic: the same pages give the same files, byte for byte,
whatever the partitions of the input.  Tasks write under temporary names; a
manifest then says which files belong to the archive and gives them their final
names, so files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.ranges import count_below, sampled_splitters
from tallyguard.workspace import new_run_dir

FILE_BYTES = 1 << 30
RANGE_BYTES = 256 << 20
#: A small archive is written in up to so many smaller ranges.
FEW_RANGES, SMALL_RANGE_BYTES = 32, 8 << 20
LEAST_REVISIT_BYTES = 1000
BATCH_ROWS = 500
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, temporary string, records long, bytes long"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    date: str = DATE,
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``.

    The folder's address must be one that tasks can open (a shared path, or an
    address that pyarrow's file systems know).  Records are sorted by page_id in
    ranges cut by sampled splitters; each range has files of its own, which
    roll when they reach ``file_bytes`` compressed.  Headers and digests are
    made anew; ``date`` is the WARC-Date of all records.

    Of the records with equal payloads of ``LEAST_REVISIT_BYTES`` or more, that
    with the largest page_id is a response and the others are revisits of it.
    Rows that share this page_id are all responses.  A null html counts as
    empty; a null page_id is below all others, and such rows are always responses.
    Other columns are ignored, and an empty table gives an empty archive.
    """
    spark = pages.sparkSession
    work = new_run_dir(spark, "warc")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"))

    rows.select(
        "page_id", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size")
    ).write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    long_ones = digests.where(F.col("size") >= LEAST_REVISIT_BYTES).dropna()
    long_ones.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where(
        "n > 1"
    ).write.parquet(f"{work}/repeated")
    # Both sides come from storage, so that a payload with very many copies can be split.
    revisits = (
        long_ones.join(spark.read.parquet(f"{work}/repeated"), "digest")
        .where("page_id < refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )

    total = digests.agg(F.sum(F.col("size").cast("long") + 1)).first()[0] or 0
    key = F.coalesce("page_id", F.xxhash64("digest"))
    splitters = sampled_splitters(
        digests,
        key,
        F.col("size") + 1,
        F.xxhash64("page_id", "digest"),
        total,
        max(1, total // range_bytes, min(FEW_RANGES, total // SMALL_RANGE_BYTES)),
    )
    # A revisit's target travels as a row of its own that sorts just before the page.
    marked = revisits.select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to"
    ).unionByName(rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))), allowMissingColumns=True)
    ordered = (
        marked.withColumn("range", count_below(key, splitters, or_equal=True))
        .repartitionById(len(splitters) + 1, "range")
        .sortWithinPartitions("range", key, "page_id", "digest", F.col("refers_to").isNull(), "url")
    )
    temporary = f"{folder}/temporary-{uuid.uuid4().hex}"

    def write(batches):
        writer = _Writer(temporary, file_bytes, date)
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                writer.add(*row)
            yield from writer.manifest()
        writer.roll()
        yield from writer.manifest()

    ordered.select("range", "page_id", "url", "html", "digest", "refers_to").mapInArrow(
        write, MANIFEST
    ).write.parquet(f"{work}/written")

    def commit(batches):
        for batch in batches:
            for name, old in zip(batch["name"].to_pylist(), batch["temporary"].to_pylist()):
                files, path = fs.FileSystem.from_uri(f"{folder}/{name}")
                # A repeated task finds what it moved before.
                if files.get_file_info(path).type == fs.FileType.NotFound:
                    files.move(fs.FileSystem.from_uri(old)[1], path)
            yield batch

    spark.read.parquet(f"{work}/written").mapInArrow(commit, MANIFEST).drop("temporary").write.parquet(
        f"{folder}/manifest"
    )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read an archive of ``write_warc``: one row per record, every payload checked.

    Returns page_id, url, record_type (response or revisit), refers_to (the
    page_id of the response that a revisit repeats), payload_bytes and
    payload_digest (both of the full payload, also for revisits) and, unless
    ``payloads`` is false, payload (null for revisits).  A payload that does not
    match its digest is an error.
    """
    names = spark.read.parquet(f"{folder}/manifest").select("name")
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string" + ", payload binary" * payloads
    )

    def read(batches):
        for batch in batches:
            for name in batch["name"].to_pylist():
                files, path = fs.FileSystem.from_uri(f"{folder}/{name}")
                with files.open_input_stream(path, compression=None) as stored:
                    yield from _batches(_records(stored, payloads))

    return names.repartition(max(1, names.count()), "name").mapInArrow(read, schema)


class _Writer:
    """Writes sorted rows to archive files and lists the files that are complete."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.folder, self.file_bytes, self.date = folder, file_bytes, date
        self.out = self.range = None
        self.page = (None, None)
        self.targets: dict[str, int] = {}
        self.done: list[tuple] = []

    def add(self, part, page_id, url, html, digest, refers_to) -> None:
        if self.page != (part, page_id):
            self.page, self.targets = (part, page_id), {}
        if refers_to is not None:
            self.targets[digest] = refers_to
            return
        if part != self.range or self.out and self.out.tell() >= self.file_bytes:
            self.roll()
            self.number = self.number + 1 if part == self.range else 0
            self.range, self.records = part, 0
            self.name = f"part-{part:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/{uuid.uuid4().hex}-{self.name}"
            files, path = fs.FileSystem.from_uri(self.temporary)
            files.create_dir(path.rpartition("/")[0], recursive=True)
            self.out = files.open_output_stream(path, compression=None)
        self.out.write(gzip.compress(self._record(page_id, url, html.encode(), digest), 6, mtime=0))
        self.records += 1

    def roll(self) -> None:
        if self.out:
            size = self.out.tell()
            self.out.close()
            self.out = None
            self.done.append((self.name, self.temporary, self.records, size))

    def manifest(self) -> Iterator[pa.RecordBatch]:
        if self.done:
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*self.done), types)]
            yield pa.record_batch(columns, names=["name", "temporary", "records", "bytes"])
            self.done = []

    def _record(self, page_id, url, payload: bytes, digest: str) -> bytes:
        target = self.targets.get(digest)
        head = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
        block = head if target is not None else head + payload
        # Characters that would end or split a header line are percent-encoded.
        address = None if url is None else "".join(c if c.isprintable() and c != " " else quote(c) for c in url)
        fields = {
            "WARC-Type": "response" if target is None else "revisit",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}')}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": address,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
            "WARC-Profile": None if target is None else REVISIT_PROFILE,
            "Page-ID": page_id,
            "Refers-To-Page-ID": target,
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block),
        }
        return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


def _head(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode()


def _read_head(stored) -> dict[str, str]:
    lines = iter(stored.readline, b"\r\n")
    next(lines)
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)


def _records(stored, payloads: bool) -> Iterator[tuple]:
    archive = io.BufferedReader(gzip.GzipFile(fileobj=stored))
    while archive.peek(1):
        fields = _read_head(archive)
        block = io.BytesIO(archive.read(int(fields["Content-Length"])))
        archive.read(4)
        size = int(_read_head(block)["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        page_id, refers_to = (fields.get(k) for k in ("Page-ID", "Refers-To-Page-ID"))
        yield (
            page_id and int(page_id),
            fields.get("WARC-Target-URI"),
            fields["WARC-Type"],
            refers_to and int(refers_to),
            size,
            digest,
            *([payload] if payloads else []),
        )


def _batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    while rows := list(islice(records, BATCH_ROWS)):
        columns = list(zip(*rows))
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, types)], names=names[: len(columns)]
        )
