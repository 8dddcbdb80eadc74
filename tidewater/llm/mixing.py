"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected the same number of times: the
source's target over its size. These expectations are summed along the
source's documents, one random offset is added, and a document is emitted once
for every whole number that its stretch of the sum crosses. Documents are
lined up by size, so that the words taken stay within about one document of
the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``).

    Sources in the order of their names, null last, take the weights in turn.
    Together the targets are ``share`` times all sizes. A target stops at
    ``cap`` times its source's size, and the rest is shared again by weight:
    that is one common level of words per weight for all sources below their
    cap, found here from sums along the sources in the order they reach it.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(cap))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
             ) / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every)
    return levels.withColumn("common", common).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: float = 2.0,
                seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", columns: list[str] | None = None) -> DataFrame:
    """How often each document enters the mix.

    Columns: ``doc`` (the input row as a struct, so its columns can have any
    names; only ``columns`` of it if given), ``size`` in words, ``source_size``, ``target`` (its source's)
    and ``copies`` (0 to ``cap``, rounded up). ``cap`` limits how often any
    text is repeated.

    Null and empty texts have size 0. Null sources are one source. A source
    without words has target 0 and is not taken. Repeated rows are separate
    documents. An empty table gives an empty result. The same rows and seed
    give the same mix however the rows are partitioned.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns or docs.columns]).alias("doc"),
                       docs[f"`{source_column}`"].alias("source"), word_count(docs[f"`{text_column}`"]).alias("size"),
                       docs[f"`{id_column}`"].alias("id"))
    order = [F.col("source"), F.col("size"), F.col("id")]
    # The row number is final once stored: partition in the upper bits, place in the partition below.
    lined = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "mix")
    part = F.shiftright("place", 33).alias("part")
    pieces = lined.groupBy("source", part).agg(F.min("place").alias("first"), F.count("*").alias("rows"),
                                               F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("rows").over(Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    targets = source_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, cap)
    # Stored, so that the size of this table is known when the join with the documents is planned.
    starts = stored(pieces.withColumn("earlier", earlier).join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), "part", "first", "earlier", "source_size", "target"), "mix-starts")
    # Offsets are multiples of 2**-20, so that whole expectations add up exactly.
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(2 ** 20)) / F.lit(2.0 ** 20)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("place") - F.col("first") + F.col("earlier")
    crossed = F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset)
    return lined.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("place", 33) == F.col("part"))
                      ).select("doc", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document's row once per copy (see :func:`mix_sources`)."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
