"""Reading the Parquet tables of one table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def config_rows(df: DataFrame) -> list:
    """The rows of a configuration table, which become column expressions or runs."""
    return list(df.toLocalIterator())
