"""Decoding change-capture messages.

A message value is UTF-8 JSON: an envelope ``{"before", "after", "op",
"ts_ms", "source"}``, either bare or wrapped as ``{"schema", "payload"}``
depending on the converter settings of the connector. Row images are kept as
raw JSON text (a STRING field in ``from_json`` captures a nested object
verbatim) and parsed against a per-table schema only where a job needs typed
columns. One ``from_json`` call per message serves every field; a
``_corrupt_record`` column marks values that did not parse cleanly, and only
those are checked again for being JSON at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import timestamp_value

_SOURCE = "STRUCT<ts_ms: BIGINT, lsn: BIGINT, schema: STRING, table: STRING>"
_ENVELOPE = f"before STRING, after STRING, op STRING, ts_ms BIGINT, source {_SOURCE}"
# The message as parsed: the wrapped envelope under payload, the bare one at
# the top level, and the raw text of values that do not fit.
MESSAGE_JSON = (f"payload STRUCT<before: STRING, after: STRING, op: STRING, ts_ms: BIGINT, "
                f"source: {_SOURCE}>, {_ENVELOPE}, _corrupt_record STRING")


def decoded_text(value: Column | str = "value") -> Column:
    """Message bytes as text; null for a tombstone and for invalid UTF-8."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def lenient_text(value: Column | str = "value") -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.make_valid_utf8(text)


def parse_message(text: Column) -> Column:
    """One ``from_json`` of a message text against :data:`MESSAGE_JSON` (misfits land in ``_corrupt_record``)."""
    return F.from_json(text, MESSAGE_JSON, {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"})


def with_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``env``: the decoded envelope of each message.

    Fields: ``ok`` (the value is JSON; fields that do not fit are null),
    ``wrapped``, ``op``, ``before`` and ``after`` (JSON text or null),
    ``ts_ms``, ``commit_ms`` (source.ts_ms), ``lsn``, ``payload_after``
    (strict: only the image of a wrapped envelope).
    """
    parsed = df.withColumn("_text", decoded_text(value)).withColumn("_msg", parse_message(F.col("_text")))
    m = F.col("_msg")
    # A value whose fields do not all fit the envelope types still parses field
    # by field (misfits become null); only text that is not JSON is rejected.
    # As the only element of an array it must be one whole value: the parse
    # above stops after the first value and ignores what follows it. Flagged
    # values are read once more without a schema, and without single quotes.
    alone = F.concat(F.lit("["), "_text", F.lit("]"))
    whole = F.coalesce(F.json_array_length(alone) == 1, F.lit(False))
    ok = m.isNotNull() & whole & (m["_corrupt_record"].isNull() | F.from_json(
        alone, "ARRAY<STRING>", {"allowSingleQuotes": "false"}).isNotNull())
    wrapped = m["payload"].isNotNull()

    def pick(field: str) -> Column:
        return F.when(ok, F.when(wrapped, m["payload"][field]).otherwise(m[field]))

    env = F.struct(
        ok.alias("ok"),
        (ok & wrapped).alias("wrapped"),
        pick("op").alias("op"),
        pick("before").alias("before"),
        pick("after").alias("after"),
        pick("ts_ms").alias("ts_ms"),
        pick("source")["ts_ms"].alias("commit_ms"),
        pick("source")["lsn"].alias("lsn"),
        F.when(ok, m["payload"]["after"]).alias("payload_after"),
    )
    return parsed.withColumn("env", env).drop("_msg", "_text")


# Passing an explicit parse mode keeps each image parse whole: without options
# the optimizer splits one from_json into a separate full parse per field read.
_IMAGE_OPTIONS = {"mode": "PERMISSIVE"}


def keep_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, in one generator step.

    Equivalent to ``df.where(condition).select(*columns)``. A plain filter on
    parsed fields would be pushed below the projection that parses the
    message and repeat the JSON parse inside the filter; a generator output
    cannot be pushed through, so each message is parsed once.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def typed_image(image_json: Column, schema: str, timestamps: list[str]) -> Column:
    """Parse an image's JSON text against ``schema``; timestamp texts become TIMESTAMP_NTZ.

    Missing fields and values that do not fit their type are null; fields not
    in the schema are dropped.
    """
    parsed = F.from_json(image_json, schema, _IMAGE_OPTIONS)
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    fields = []
    for name in names:
        value = parsed[name]
        if name in timestamps:
            value = timestamp_value(value)
        fields.append(value.alias(name))
    return F.when(image_json.isNotNull(), F.struct(*fields))
