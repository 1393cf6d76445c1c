"""Reading the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``. Column pruning and
    filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
