"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly ``<data_dir>/<name>.parquet``.

    A file stream lists folders, so a table stored as one file is streamed through
    a glob that matches only it; a table stored as a folder of parts matches too.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
