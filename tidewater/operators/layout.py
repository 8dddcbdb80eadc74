"""Tables laid out so that filters on either of two columns skip most files."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_path


def ranked(rows: DataFrame, order: Sequence[Column | str], rank: str) -> DataFrame:
    """Add ``rank``: each row's place, from 0, when all rows are ordered by ``order``.

    Rows are range partitioned, sorted and stored; each partition's row count
    gives the first place of the next one, so no task sees all rows.
    """
    path, name = work_path(rows.sparkSession, "ranked"), "_place"
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    placed.write.parquet(path)
    stored = rows.sparkSession.read.schema(placed.schema).parquet(path)
    part = F.shiftright(name, 33)
    counts = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # one row a partition
    first = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return stored.join(F.broadcast(counts.select("_part", first.alias("_first"))), part == F.col("_part")).withColumn(
        rank, F.col("_first") + F.col(name) - F.shiftleft("_part", 33)).drop(name, "_part", "_first", "_rows")


def clustered(rows: DataFrame, first: str, second: str, files: int = 64) -> DataFrame:
    """The rows in ``files`` partitions of about equal size, each a small range of both columns.

    Rows are cut into slabs along ``first`` and every slab into files along
    ``second``, both by exact ranks. So a value of ``first`` is in the files of
    one slab, two if it lies at a border, and a value of ``second`` in about
    one file per slab. Equal values can be in several files: no value is too
    frequent. Written as it is, each partition makes one file.
    """
    slabs = isqrt(files)
    total = rows.count()
    others = [c for c in rows.columns if c not in (first, second)]
    along = ranked(rows, [first, second, *others], "_rank").withColumn("_slab", F.floor(F.col("_rank") * slabs / max(total, 1))).drop("_rank")
    start = F.ceil(F.col("_slab") * total / slabs)
    within = F.col("_rank") - start
    size = F.ceil((F.col("_slab") + 1) * total / slabs) - start
    # The first slabs take the files that are left over.
    share, extra = divmod(files, slabs)
    mine = share + F.when(F.col("_slab") < extra, 1).otherwise(0)
    file = F.col("_slab") * share + F.least("_slab", F.lit(extra)) + F.floor(within * mine / size)
    return ranked(along, ["_slab", second, first, *others], "_rank").withColumn("_file", file.cast("int")).repartitionById(
        files, "_file").select(*rows.columns)


def file_ranges(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file of a stored table: its rows and the least and greatest value of each column."""
    ends = [f(c).alias(f"{n}_{c}") for c in columns for n, f in (("min", F.min), ("max", F.max))]
    return table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"), *ends)
