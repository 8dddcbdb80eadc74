"""Products that stay out of stock, found in their change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import max_before, next_in_key, quantile_ranges


def stock_alerts(levels: DataFrame, after_ms: int = 3_600_000, events_per_range: int = 500_000) -> DataFrame:
    """One row per time that a product was out of stock for ``after_ms`` or longer.

    ``levels`` has one row per change: ``product_id``, ``lsn``, ``at_ms`` and
    ``empty``. Only changes from stock to none and back matter. They are found
    per product and range of commit positions, so that a product which changes
    all the time is spread over many tasks. A product still out of stock counts
    up to the latest change of any product.
    """
    ranged = quantile_ranges(levels, "lsn", "range", -(-levels.count() // events_per_range))
    state = F.struct("lsn", "empty").alias("state")
    seen = max_before(ranged.select("*", state), ["product_id"], "lsn", "state", "former", F.col("range"))
    turns = seen.where(F.col("empty") != F.coalesce("former.empty", F.lit(False))).select(
        "product_id", "lsn", "at_ms", "empty", "range").checkpoint()
    ended = next_in_key(turns, ["product_id"], "lsn", "at_ms", "back_ms", "range").where("empty")
    latest = levels.agg(F.max("at_ms")).first()[0]
    return ended.where(F.coalesce("back_ms", F.lit(latest)) - F.col("at_ms") >= after_ms).select(
        "product_id", "lsn", F.timestamp_millis("at_ms").alias("out_since"),
        F.timestamp_millis(F.col("at_ms") + after_ms).alias("alert_at"), F.timestamp_millis("back_ms").alias("back_at"))
