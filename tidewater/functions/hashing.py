"""Seeded hashes that order or bucket rows the same way on any cluster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_hash(key_text: Column, seed: int = 42) -> Column:
    """Lower-case md5 hex of "<seed>:<key>", the ordering key of the train/test split."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key_text))


def hash_prefix_int(key_text: Column, seed: int = 42, hex_digits: int = 8) -> Column:
    """Integer value of the first ``hex_digits`` hex digits of :func:`split_hash`."""
    return F.conv(F.substring(split_hash(key_text, seed), 1, hex_digits), 16, 10).cast("bigint")


def fold_of(key_text: Column, folds: int = 5, seed: int = 42) -> Column:
    """Cross-validation fold: the first 8 hex digits of the split hash modulo ``folds``."""
    return F.pmod(hash_prefix_int(key_text, seed, 8), F.lit(folds)).cast("int")
