"""Parquet input tables, always read with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitalflow.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables (``record_rows``, ``workout_rows``, ``export_archives``,
    ``archive_entries``) from ``data_dir`` with its declared schema; nothing is inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
