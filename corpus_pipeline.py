"""Turn crawled documents into training sequences, stage by stage.

Each stage takes the documents that the one before it kept and decides on all
of them.  Every stage but the last returns documents with all their columns, and
none returns rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import contamination, jobs, near_copies, packing, quality
from tallyguard.sources.tables import read_table
from tallyguard.workspace import new_run_dir

PLACE = "_place_in_files"


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality discriminant rejects.

    A null text is judged as an empty one, and each repeated row by itself.
    Without labels of both classes nothing is rejected for its text.
    """
    model, _ = jobs.fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.score_texts(model, F.col("text")) >= jobs.LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies keep exactly one row, the first as they are stored.

    Rows are told apart by their place, so repeated rows count as copies and
    rows that share an id as different documents.  Rows without words stay.
    """
    # Places agree each time ``docs`` is read, as it comes straight from files.
    placed = docs.withColumn(PLACE, F.monotonically_increasing_id())
    groups = near_copies.group_near_copies(placed.select(F.col(PLACE).alias("doc_id"), "text"))
    repeats = groups.where("component_id < doc_id").select(F.col("doc_id").alias(PLACE))
    return placed.join(repeats, PLACE, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a benchmark text; null and empty texts stay."""
    return contamination.without_passages(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences.

    Each row is a document of its own; one without text is a single end token.
    """
    return packing.pack_documents(
        docs, jobs.word_tokenizer(), end_id=jobs.END_ID, sequence_length=jobs.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing what each one returns."""
    stored = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
