"""Lake tables: folders of columnar files on any Hadoop file system.

The format is an argument (``parquet`` by default; ``delta`` where its
connector is installed). Writes replace the table, so a rerun gives the same
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a lake table, replacing it by default."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current content of a lake table."""
    return spark.read.format(fmt).load(path)


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Is there a lake table at ``path``?"""
    try:
        read_table(spark, path, fmt)
    except AnalysisException:
        return False
    return True


def filter_select(spark: SparkSession, path: str, predicate, columns: Sequence[str],
                  fmt: str = "parquet") -> DataFrame:
    """Ad-hoc filter and projection; both reach the scan (pushed filters, pruned read schema)."""
    return read_table(spark, path, fmt).where(predicate).select(*columns)


def group_by(spark: SparkSession, path: str, keys: Sequence[str], aggs, fmt: str = "parquet") -> DataFrame:
    """Ad-hoc grouping over a lake table: a partial and a final hash aggregate."""
    return read_table(spark, path, fmt).groupBy(*keys).agg(*aggs)


def _is_data_path(path_col, table_path: str):
    # Skip log and hidden files and folders below the table's own (names starting with '_' or '.'), as table readers do.
    folder = "/" + table_path.split(":", 1)[-1].strip("/").split("/")[-1] + "/"
    return ~F.substring_index(path_col, folder, -1).rlike(r"(^|/)[_.]")


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a Parquet table: file_name (base name), bytes, rows.

    Sizes come from a listing (the ``binaryFile`` source without its content
    column reads no file bodies); row counts from one scan grouped by the
    file's metadata column. Raises ``FileNotFoundError`` when the folder is
    missing or holds no data file.
    """
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                   .option("recursiveFileLookup", "true").load(path).select("path", "length"))
    except AnalysisException as exc:
        raise FileNotFoundError(f"no lake table at {path}") from exc
    files = listing.where(_is_data_path(F.col("path"), path)).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("bytes"))
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no data files under {path}")
    counts = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"))
    return files.join(counts, on="file_name", how="left").select(
        "file_name", "bytes", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def sample_files(spark: SparkSession, path: str, max_files: int | None = 1) -> DataFrame:
    """Read only the first ``max_files`` data files (by name) of a Parquet table, bypassing any log.

    ``None`` reads them all.
    """
    if max_files is None:
        return spark.read.parquet(path)
    inventory = file_inventory(spark, path).select("file_name").orderBy("file_name").limit(max_files)
    names = [r["file_name"] for r in inventory.collect()]
    table = spark.read.parquet(path)
    return table.where(F.col("_metadata.file_name").isin(names))
