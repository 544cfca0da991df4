"""Loading the typed client and order tables and the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.schemas import CLIENT_SCHEMA, LINE_SCHEMA, ORDER_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_orders(spark: SparkSession, folder: str, name: str = "order_book") -> DataFrame:
    """Typed orders (id, client_id, value) as stored."""
    return _conform(read_table(spark, folder, name), ORDER_SCHEMA)


def read_clients(spark: SparkSession, folder: str, name: str = "client_book") -> DataFrame:
    """Typed client records (id, name) as stored."""
    return _conform(read_table(spark, folder, name), CLIENT_SCHEMA)


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw delivered lines (file_name, line_no, line, landed_at)."""
    return _conform(read_table(spark, folder, name), LINE_SCHEMA)
