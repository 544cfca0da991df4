"""Writing reports as tables and reading them back.

Reports are written by the executors straight to the target folder (Parquet
or JSON Lines); nothing passes through the driver.  Reading back always uses
the report's declared schema, so no inference job runs and types survive the
round trip exactly (decimals keep their two places, empty and null names stay
apart).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("parquet", "json")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` in ``fmt`` and return the path."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        # Keep explicit nulls out of the lines; absent fields read back as null.
        writer = writer.option("ignoreNullFields", "true")
    writer.save(path)
    return path


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write several tables below ``folder`` at the same time, as small ones alone leave most cores idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = [
            pool.submit(inheritable_thread_target(write_table), df, f"{folder}/{name}") for name, df in tables.items()
        ]
    for write in writes:
        write.result()


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    return spark.read.schema(schema).format(fmt).load(path)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once and return a DataFrame over the written rows.

    Later consumers read the stored table instead of recomputing its lineage,
    which also survives the loss of executors holding intermediate data.
    """
    write_table(df, path, fmt)
    return read_back(df.sparkSession, path, df.schema, fmt)


def roundtrip(df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write ``df`` to ``folder`` as Parquet and, from that copy, as JSON Lines; read both back."""
    stored = write_and_reload(df, f"{folder}/parquet")
    return {"parquet": stored, "json": write_and_reload(stored, f"{folder}/json", "json")}
