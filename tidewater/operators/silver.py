"""Cleaning raw order exports into silver tables.

Bronze orders arrive as six text columns read from CSV. Silver is the plain
clean step: drop every row with a missing field and keep all values as text.
The typed, de-duplicated and coerced variants below build on it. All
operators are narrow except where a grouping is the point
(de-duplication, per-customer grouping), and those use partial aggregation so
a hot key is pre-combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_number, integer_number, timestamp_value
from tidewater.schemas import ORDER_COLUMNS


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Silver cleaning: drop a row if any column is null; values, repeats and order are kept."""
    return df.dropna(how="any")


def drop_rows_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing a value in the named columns only."""
    return df.dropna(how="any", subset=list(columns))


def coerce_numbers(df: DataFrame, columns: Sequence[str] = ("quantity", "total_price")) -> DataFrame:
    """Replace the named text columns by their DOUBLE value (null when not a finite number).

    Every row and every other column is kept.
    """
    return df.withColumns({c: decimal_number(c) for c in columns})


def numeric_projection(df: DataFrame, feature: str = "quantity", label: str = "total_price",
                       keep: Sequence[str] = ()) -> DataFrame:
    """Feature and label as DOUBLE, rows where either is missing dropped."""
    out = df.select(*keep, decimal_number(feature).alias(feature), decimal_number(label).alias(label))
    return out.dropna(how="any", subset=[feature, label])


# Conversions for typed orders, in table order.
_TYPED_ORDER = [
    ("order_id", integer_number),
    ("customer_id", integer_number),
    ("product_id", integer_number),
    ("quantity", integer_number),
    ("total_price", decimal_number),
    ("order_date", lambda c: timestamp_value(c, trim=True)),
]


def typed_orders(bronze: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type raw order rows; ``error`` names the first column that is null or fails to convert.

    One output row per input row. Typed columns hold the converted value
    where it converts, else null. With ``keep_text`` the original texts are
    kept as ``raw_<column>`` for a quarantine table.
    """
    converted = {name: conv(F.col(name)) for name, conv in _TYPED_ORDER}
    error = F.coalesce(*[F.when(value.isNull(), F.lit(name)) for name, value in converted.items()])
    cols: list[Column] = [value.alias(name) for name, value in converted.items()]
    if keep_text:
        cols += [F.col(name).alias(f"raw_{name}") for name in ORDER_COLUMNS]
    return bronze.select(*cols, error.alias("error"))


def valid_typed_orders(bronze: DataFrame) -> DataFrame:
    """Typed orders whose every column converted."""
    return typed_orders(bronze).where(F.col("error").isNull()).drop("error")


def quarantine_rows(typed_with_text: DataFrame) -> DataFrame:
    """Original texts and error of rows that did not convert."""
    return typed_with_text.where(F.col("error").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in ORDER_COLUMNS], "error")


def dedupe_orders(silver: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """One row per order id: (kept, conflicting).

    An id whose rows are all identical gives that row with ``copies``; an id
    carrying two or more distinct rows is returned in ``conflicting`` (all its
    rows). One shuffle on the key: the minimum and maximum of the other
    columns are equal exactly when all rows of the id are equal.
    """
    others = [c for c in silver.columns if c != key]
    row = F.struct(*others)
    grouped = silver.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"),
                                      F.max(row).alias("hi"))
    kept = grouped.where(F.col("lo") == F.col("hi")).select(
        key, *[F.col("lo")[c].alias(c) for c in others], "copies")
    bad_ids = grouped.where(F.col("lo") != F.col("hi")).select(key)
    conflicting = silver.join(bad_ids, on=key, how="left_semi")
    return kept, conflicting


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a checkable order (a top-k, not a full sort)."""
    return df.orderBy(*(order or df.columns)).limit(n)


def orders_of_customer(silver: DataFrame, customer: str, start: str, end: str) -> DataFrame:
    """One customer's silver orders with ``start <= order_date < end``.

    The customer is compared as exact text, so the filter reaches the Parquet
    scan; dates that do not parse never match.
    """
    when_ = timestamp_value(F.col("order_date"))
    return (silver.where(F.col("customer_id") == F.lit(customer))
            .where((when_ >= F.lit(start).cast("timestamp_ntz")) & (when_ < F.lit(end).cast("timestamp_ntz")))
            .select("order_id", "quantity", "total_price", "order_date"))


def orders_by_customer(silver: DataFrame) -> DataFrame:
    """Per customer text: order lines, distinct orders, total quantity and revenue."""
    return silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(decimal_number("quantity")).alias("quantity_sum"),
        F.sum(decimal_number("total_price")).alias("revenue"),
    )
