"""Order-dependent steps per key that stay balanced when one key is huge.

A window partitioned by a key sends all rows of that key to one task. Change
logs are dominated by a few hot rows (one product may carry a large share of
all messages), and a broker partition is a single key for per-partition
order. The helpers here split each key into ranges of its ordering column,
solve the step inside each (key, range) and then fix the range boundaries
through a small table with one row per (key, range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_ranges(df: DataFrame, order: str, out: str, ranges: int) -> DataFrame:
    """Add ``out``: the index of ``order``'s range among about ``ranges`` equal-count ranges.

    Range bounds come from one approximate-quantile pass (a small list of
    numbers); assignment is a binary search per row. Ranges are monotone in
    ``order``.
    """
    if ranges <= 1:
        return df.withColumn(out, F.lit(0))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.select(F.col(order).cast("double").alias("_o")).approxQuantile("_o", probs, 0.25 / ranges)
    splits = [float("-inf")] + sorted({b for b in bounds}) + [float("inf")]
    with_o = df.withColumn("_o", F.col(order).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_o", outputCol="_o_range", handleInvalid="keep").transform(with_o)
    return bucketed.withColumn(out, F.col("_o_range").cast("int")).drop("_o", "_o_range")


def next_in_key(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                range_col: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key by ``order`` (null for the last row).

    ``range_col`` must be monotone in ``order`` within a key (see
    :func:`quantile_ranges`). ``order`` must be unique within a key.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, range_col).orderBy(order)
    # lead of a struct is null only when there is no next row, even if the next value is null.
    inner = df.withColumn("_nx", F.lead(F.struct(F.col(value).alias("v"))).over(w))
    # Grouped from the windowed rows, which are already partitioned by (key, range):
    # no second shuffle and no second evaluation of the input.
    firsts = inner.groupBy(*keys, range_col).agg(F.min(F.struct(order, value)).alias("_first"))
    following = firsts.withColumn("_next_first", F.lead(F.col("_first")[value]).over(
        Window.partitionBy(*keys).orderBy(range_col))).select(*keys, range_col, "_next_first")
    last_rows = inner.where(F.col("_nx").isNull()).drop("_nx").join(
        following, on=[*keys, range_col], how="left").withColumnRenamed("_next_first", out)
    middle = inner.where(F.col("_nx").isNotNull()).withColumn(out, F.col("_nx")["v"]).drop("_nx")
    return middle.unionByName(last_rows)


def max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
               ranges: Column) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over earlier rows of the same key by ``order``.

    ``order`` is an integer position (such as an offset) and ``ranges`` numbers
    ranges of it that are small enough for a window; the maximum of all
    earlier ranges comes from a per-(key, range) table.
    """
    keys = list(keys)
    ranged = df.withColumn("_r", ranges)
    w = Window.partitionBy(*keys, "_r").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_in", F.max(value).over(w))
    # From the windowed rows (already partitioned by key and range), so the input is evaluated once.
    per_range = inner.groupBy(*keys, "_r").agg(F.max(value).alias("_rmax"))
    earlier = per_range.withColumn("_before", F.max("_rmax").over(
        Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1))).select(
        *keys, "_r", "_before")
    joined = inner.join(earlier, on=[*keys, "_r"], how="left")
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_r", "_in", "_before")
