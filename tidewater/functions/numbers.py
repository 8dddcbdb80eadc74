"""Strict text-to-value conversions as JVM column expressions.

Raw exports carry numbers and times as text with junk mixed in ("bad",
"NaN", "12,50", "$40.00", "1O", month 13). Spark's casts accept more than a
plain literal (for example "1d" or "Infinity"), so each conversion first
checks the literal's shape with a regular expression and only then casts with
``try_cast``. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer literal: optional sign and digits only.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
# A zoneless timestamp with 0 to 6 fraction digits.
TIMESTAMP_LITERAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(c: Column | str) -> Column:
    """DOUBLE value of text that, trimmed of spaces, is a finite decimal literal; else null."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def integer_number(c: Column | str) -> Column:
    """BIGINT value of text that, trimmed of spaces, is an integer literal within 64 bits; else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def timestamp_value(c: Column | str, trim: bool = False) -> Column:
    """TIMESTAMP_NTZ of text "yyyy-MM-dd HH:mm:ss[.ffffff]" naming a real calendar time; else null."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(TIMESTAMP_LITERAL), text.try_cast("timestamp_ntz"))
