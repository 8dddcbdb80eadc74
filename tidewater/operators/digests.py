"""Digests of id ranges, to find what differs between two copies of a table without moving equal rows.

A row's fingerprint is the MD5 of its values, taken as four whole numbers; a
range's digest combines those of its rows by exclusive or. So it depends on
nothing but the rows, and the digest of a wide range follows from those of the
narrow ranges in it. Two holders compare the widest ranges first and go on only
where digests differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (16, 256, 4096, 65536)
_WORDS = [f"word{i}" for i in range(4)]


def row_digest(columns: Sequence[str], kinds: dict[str, str]) -> Column:
    """The MD5 of a row's values, each with its length, so that null, empty and shifted values differ."""
    def text(name: str) -> Column:
        value = F.col(name)
        if kinds[name].startswith("timestamp"):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        value = value.cast("string")
        return F.coalesce(F.concat(F.char_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.md5(F.concat(*[text(c) for c in columns]).cast("binary"))


def range_start(key: str, width: int) -> Column:
    """The first id of the range that ``key`` is in."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def range_digests(rows: DataFrame, key: str, columns: Sequence[str], groups: Sequence[str] = (),
                  widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Per group, width and range with any row: ``rows`` (repeated ones once) and ``digest``.

    ``widths`` ascend, each a multiple of the one before. Only ids and
    fingerprints are shuffled, once.
    """
    digest = row_digest([key, *columns], dict(rows.dtypes))
    narrow = [*groups, "range_start"]
    once = rows.select(*groups, range_start(key, widths[0]).alias("range_start"), key, digest.alias("digest")).repartition(
        *narrow).distinct()
    words = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint").alias(w) for i, w in enumerate(_WORDS)]
    level = once.select(*narrow, F.lit(1).cast("bigint").alias("rows"), *words)
    levels = []
    for width in widths:
        level = level.withColumn("range_start", range_start("range_start", width)).groupBy(*narrow).agg(
            F.sum("rows").alias("rows"), *[F.bit_xor(w).alias(w) for w in _WORDS])
        levels.append(level.withColumn("width", F.lit(width).cast("bigint")))
    text = F.concat(*[F.lpad(F.lower(F.hex(w)), 8, "0") for w in _WORDS])
    return reduce(DataFrame.unionByName, levels).select(*groups, "width", "range_start", "rows", text.alias("digest"))


def differing_ranges(old: DataFrame, new: DataFrame, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """The narrowest ranges whose digests differ, found from the widest down.

    ``old`` and ``new`` are the digests of two copies (:func:`range_digests`
    without groups). At each width only ranges inside differing ones are compared.
    """
    found = None
    for width in sorted(widths, reverse=True):
        sides = [d.where(F.col("width") == width).select("range_start", F.col("digest").alias(n)) for d, n in ((old, "old"), (new, "new"))]
        if found is not None:
            wide = found.select(F.col("range_start").alias("wide"))
            sides = [s.join(wide, range_start("range_start", last) == F.col("wide"), "left_semi") for s in sides]
        found = sides[0].join(sides[1], "range_start", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("range_start")
        last = width
    return found


def rows_in_ranges(rows: DataFrame, key: str, ranges: DataFrame, width: int = WIDTHS[0]) -> DataFrame:
    """The rows whose id is in one of the ranges."""
    return rows.join(ranges.select(F.col("range_start").alias("_range")), range_start(key, width) == F.col("_range"), "left_semi")
