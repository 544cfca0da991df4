"""The operators as jobs over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import (
    contamination,
    extraction,
    hard_negatives,
    language_model,
    mixing,
    near_copies,
    neighbours,
    packing,
    quality,
    sharding,
    spelling,
    urls,
    warc,
)
from tallyguard.sources.tables import read_table
from tallyguard.workspace import new_run_dir

#: Top-level domains and sections of sites that a crawl takes or leaves.
URL_RULES = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)
"""
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_LENGTH = 2048
END_ID = 1
LEAST_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.shard_by_size(
        records, SHARDS, id_column="doc_id", group_column="text_hash", size_column="size"
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    text = extraction.extract_text(F.col("html"))
    return (
        read_table(spark, folder, "pages")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every crawled page as WARC and list what the archive holds."""
    archive = new_run_dir(spark, "archive")
    warc.write_warc(read_table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and say which tokens went where."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), word_tokenizer(), end_id=END_ID, sequence_length=SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a discriminant fitted to four fifths of the labelled ones."""
    model, values = fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return values.withColumn("score", quality.score_statistics(model, F.col("statistics"))).select(
        "doc_id", "held_out", "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[quality.Discriminant, DataFrame]:
    """A discriminant of ``labels.quality``, and what it was fitted to: doc_id, held_out, statistics.

    Every document is measured; the labels of held-out ones are never learnt from.
    """
    spark = docs.sparkSession
    measured = new_run_dir(spark, "quality")
    quality.statistics(docs.select(F.col("doc_id").alias("id"), "text")).write.parquet(measured)
    values = spark.read.parquet(measured).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
        "statistics",
    )
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return quality.fit(values.where("NOT held_out").join(known, "doc_id")), values


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on a grid of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    )
    vectors = embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return neighbours.largest_products(vectors, queries, 5)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, folder, "documents")
    return language_model.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are copies of each other or nearly so."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark text."""
    return contamination.find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five best positives of every hundredth embedding, on a grid of 1/256.

    A negative scores between 30 and 90 per cent of the positive.
    """

    def on_grid(x):
        nearest = F.rint(x.cast("double") * 256)
        return nearest - (nearest > x.cast("double") * 256).cast("double")

    return hard_negatives.mine(
        embeddings.select("vec_id", "label", F.transform("embedding", on_grid).alias("vector")),
        embeddings.where(F.col("vec_id") % 100 == 0),
        positives=5,
        negatives=10,
        least_percent=30,
        most_percent=90,
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of at least five letters and three occurrences with the common word it misspells."""
    return spelling.group_variants(docs, least_length=5, least_count=3, times_as_common=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighted 5, 2 and 1 in turn."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")
    )
    return mixing.mix_groups(
        docs, id_column="doc_id", group_column="source", size_column="size", weights=SOURCE_WEIGHTS, share=1.5, most=2
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")
