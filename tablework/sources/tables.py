"""Stored Parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Path of the stored table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema.

    The declared schema is handed to the Parquet reader, so only the columns a
    job selects are read and its filters reach the scan.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
