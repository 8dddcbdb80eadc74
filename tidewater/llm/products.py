"""Whole-number vectors, and blocks of them that meet in tasks, for searches by inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import batches_of, stored

# Candidates and queries to a block: what one task holds at once.
HELD, ASKED = 4_096, 1_024


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str,
                  label_column: str | None = None) -> DataFrame:
    """Usable rows as ``row``, ``vec_id``, ``vector`` (``floor(scale * x)`` of each component), ``norm`` and ``label``.

    All are in ``bucket`` 0.
    Left out are rows whose vector (or label, if asked for) is null, vectors
    that are empty or hold null or non-finite values, those of another length
    than most, and those so long that an inner product may not fit a LONG.
    The rows are stored, so that their numbers stay the same.
    """
    label = vectors[f"`{label_column}`"] if label_column else F.lit(0)
    raw = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("vec_id"), label.cast("long").alias("label"),
                         vectors[f"`{vector_column}`"].cast("array<double>").alias("raw"))
    squares = F.aggregate("raw", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))
    finite = F.forall("raw", lambda x: x.isNotNull() & (F.abs(x) < 2.0 ** 62 / scale))
    usable = raw.where("vec_id is not null and label is not null and size(raw) > 0").where(finite).where(squares < 2.0 ** 62)
    common = usable.groupBy(F.size("raw").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return stored(usable.where(F.size("raw") == (common["length"] if common else 0)).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label",
        F.transform("raw", lambda x: F.floor(x * scale)).alias("vector"), F.sqrt(squares).alias("norm"),
        F.lit(0).alias("bucket")), "whole-vectors")


def meeting_blocks(held: DataFrame, asked: DataFrame) -> DataFrame:
    """Both tables cut into blocks within each ``bucket``; each pair of blocks shares a ``key``.

    A row is sent once per block of the other side. Both sides need ``bucket``
    (0 to 127) and ``row``; other columns are kept, null where a side lacks them.
    """
    counts = [t.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias(name))
              for t, size, name in ((held, HELD, "held"), (asked, ASKED, "asked"))]
    blocks = F.broadcast(counts[0].join(counts[1], "bucket"))  # one row a bucket

    def sent(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64("row"), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        met = rows.join(blocks, "bucket").select(*rows.columns, mine.alias(own), theirs.alias(other))
        key = F.shiftleft(F.col("bucket").cast("long"), 56) + F.shiftleft("held", 28) + F.col("asked")
        return met.withColumn("key", key).withColumn("asks", F.lit(asks)).drop("held", "asked", "bucket")

    return sent(held, "held", "asked", False).unionByName(
        sent(asked, "asked", "held", True), allowMissingColumns=True).repartition("key").sortWithinPartitions("key")


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The candidates and the queries of each key of :func:`meeting_blocks`."""
    for table in batches_of(batches, "key", limit=1):
        key, asks = table["key"].to_numpy(), table["asks"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            some, mine = table.slice(start, end - start), asks[start:end]
            if mine.any() and not mine.all():
                yield some.filter(pa.array(~mine)), some.filter(pa.array(mine))


def together(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many small batches as one."""
    held = list(parts)
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table, one row each."""
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def exact_type(*norms: np.ndarray) -> type:
    """The fastest number type in which all inner products of vectors of these lengths are exact."""
    return np.float64 if np.prod([n.max(initial=0) for n in norms]) < 2 ** 52 else np.int64


def first_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, highest first, ties to the smaller id."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))


def ranked(found: DataFrame, keys: list[str], score: str, identity: str, count: int) -> DataFrame:
    """The ``count`` best rows of each key with their ``rank``, ties to the smaller id."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), identity)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

