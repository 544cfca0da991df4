"""JSON Lines files below a path, as lines: in one go or as a stream.

Every file below the path is read, in subfolders too, as UTF-8 text.  Each line
comes with the file it is from, so that ``json_lines`` can read its records and
tie them to their source.  The time at which a file was last changed stands for
its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def read_files(spark: SparkSession, path: str, *, numbered: bool = False) -> DataFrame:
    """The lines of all files below ``path``: file_name, line and landed_at.

    ``numbered`` adds line_no, from 1, which makes these the columns that loading
    and reject reports need.  A file is then read by one task as a whole; without
    it, large files are split among tasks.  A missing path is an error.
    """
    return _lines(spark.read, path, numbered)


def stream_files(
    spark: SparkSession, path: str, *, numbered: bool = False, files_per_trigger: int = 1000
) -> DataFrame:
    """The same lines as a stream that takes files as they land, however late, oldest first."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d")
    return _lines(reader, path, numbered)


def _lines(reader, path: str, numbered: bool) -> DataFrame:
    text = reader.format("text").option("recursiveFileLookup", "true").option("wholetext", numbered).load(path)
    source = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    if not numbered:
        return source
    # What follows the last line break is a line only if there is something.
    lines = F.split(F.regexp_replace("line", rf"({LINE_BREAK})\z", ""), LINE_BREAK)
    return source.where("line <> ''").select("file_name", F.posexplode(lines).alias("place", "line"), "landed_at").select(
        "file_name", (F.col("place") + 1).cast("long").alias("line_no"), "line", "landed_at"
    )
