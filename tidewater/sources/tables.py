"""Reading the shop's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import join_path


def table_path(folder: str, name: str) -> str:
    """Path of the stored table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
