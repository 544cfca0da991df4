"""Continuous typed ingestion of delivered JSON Lines files.

Each micro-batch of lines is parsed once and written as two ``kind``
partitions (the typed records with their source line, and a quarantine of
lines that are not JSON) plus one summary row per landed file, so the inbox
can be watched while it fills.
A batch writes into its own ``batch_id=N`` folder with overwrite, so when a
restart replays a batch (same id, same files, as the checkpoint guarantees)
it replaces its earlier partial output instead of adding to it: every record
lands exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyguard.sources import json_lines as J


SUMMARIES = "file_summaries"


def _batch_writer(schema: T.StructType, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds at most ``files_per_trigger`` files, so keeping
        # its parsed lines for the two writes is bounded by the trigger size.
        parsed = J.parse_lines(batch, schema, check_fields=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            J.outcomes(parsed, schema).write.mode("overwrite").partitionBy("kind").parquet(
                f"{out_dir}/batch_id={batch_id}"
            )
            # Each file lands whole in one micro-batch, so its summary is final.
            J.file_summary(parsed).write.mode("overwrite").parquet(
                f"{out_dir}/{SUMMARIES}/batch_id={batch_id}"
            )
        finally:
            parsed.unpersist()

    return write


def start_ingest(
    lines: DataFrame, schema: T.StructType, out_dir: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Start ingesting a line stream into ``out_dir`` (records and quarantine by ``kind``).

    With ``until_caught_up`` the query processes everything available (in
    several micro-batches) and stops; otherwise it keeps running.
    """
    writer = (
        lines.writeStream.foreachBatch(_batch_writer(schema, out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


def _outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    # The per-file summaries live in their own folder beside the batches.
    return spark.read.option("basePath", out_dir).parquet(f"{out_dir}/batch_id=*")


def ingested(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The records ingested so far, with their source line."""
    return J.outcome_table(_outcomes(spark, out_dir), J.OUTCOME_RECORDS, schema)


def quarantined(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The non-JSON lines ingested so far."""
    return J.outcome_table(_outcomes(spark, out_dir), J.OUTCOME_QUARANTINE, schema)


def file_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per ingested file: arrival, line counts and how its lines read, as files land."""
    return spark.read.parquet(f"{out_dir}/{SUMMARIES}").drop("batch_id")
