"""Reading the project's Parquet tables from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; columns are pruned and filters pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))
