"""Erasing the personal fields of deleted customers from kept messages and snapshots."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.envelope import decoded_text, with_envelope
from tidewater.operators.changes import latest_events
from tidewater.schemas import change_topic

PERSONAL = ("name", "email")


def deleted_ids(events: DataFrame) -> DataFrame:
    """``entity_id`` of every row whose latest event is a delete."""
    return latest_events(events).where(F.col("op") == "d").select("entity_id")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _blanked(text: str | None) -> str | None:
    """The message with the personal fields of both row images null; None for text that is not JSON."""
    try:
        message = json.loads(text, parse_constant=_refuse)
    except (TypeError, ValueError):
        return None
    if isinstance(message, dict):
        for envelope in (message, message.get("payload")):
            for side in ("before", "after"):
                image = envelope.get(side) if isinstance(envelope, dict) else None
                if isinstance(image, dict):
                    image.update({field: None for field in PERSONAL if field in image})
    return json.dumps(message)


@F.pandas_udf(StringType())
def blanked(texts: pd.Series) -> pd.Series:
    """:func:`_blanked` for a batch of messages."""
    return texts.map(_blanked)


def erase_from_messages(messages: DataFrame, erased: DataFrame, table: str = "customers") -> DataFrame:
    """Every message with ``erased`` and its value, personal fields blanked where it concerns an erased id.

    A message concerns the id in its key and those in its images. Ids and
    positions alone are joined to find the messages; values are rewritten only
    where one was found, and all others keep their bytes.
    """
    key = f"{table[:-1]}_id"
    mine = with_envelope(messages.where((F.col("topic") == change_topic(table)) & F.col("value").isNotNull()))
    in_key = F.from_json(decoded_text("key"), f"payload STRUCT<{key}: BIGINT>, {key} BIGINT")
    images = [F.from_json(F.col(f"env.{side}"), f"{key} BIGINT")[key] for side in ("before", "after")]
    position = ["topic", "partition", "offset"]
    ids = mine.select(*position, F.explode(F.array_distinct(F.array(
        in_key["payload"][key], in_key[key], *images))).alias("entity_id"))
    found = ids.join(erased, on="entity_id", how="left_semi").select(*position).distinct().withColumn(
        "erased", F.lit(True))
    flagged = messages.join(found, on=position, how="left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    new_value = blanked(F.when(F.col("erased"), decoded_text("value"))).cast("binary")
    return flagged.select(*position, "erased", F.when(F.col("erased"), new_value).otherwise(F.col("value")).alias("value"),
                          "key", "timestamp", "timestampType")


def erase_from_rows(rows: DataFrame, erased: DataFrame, key: str = "customer_id") -> DataFrame:
    """Table rows with the personal fields of erased ids null."""
    marked = rows.join(erased.select(F.col("entity_id").alias(key), F.lit(True).alias("_erased")), on=key, how="left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                           for c in rows.columns])
