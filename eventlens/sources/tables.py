"""Reading the shop's logs as DataFrames with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLES


def table_path(input_dir: str, name: str) -> str:
    """Location of a log table: ``<input_dir>/<name>.parquet``."""
    return os.path.join(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one log with its declared schema (never inferred).

    Parquet column pruning and filter push-down apply, so a job that reads two
    columns scans two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(input_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a log stored at an explicit path, with the schema of table ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)
