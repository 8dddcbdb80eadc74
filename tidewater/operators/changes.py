"""Change-capture operators: from message bytes to events, current state and history.

Producing events (snapshot, diff, encode) and consuming them (decode,
extract, current state, history, audits) are column expressions, joins and
groupings that work on batch frames; the row-wise ones also work on
streaming frames.

Latest-per-key state is a grouping with ``max(struct(lsn, ...))``: it is
partially aggregated on the map side, so a row changed millions of times
costs one row per map task in the shuffle. Redeliveries carry the same
commit position (lsn) and collapse in the same step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.envelope import decoded_text, keep_where, lenient_text, typed_image, with_envelope
from tidewater.operators.ordered import max_before, next_in_key, quantile_ranges
from tidewater.schemas import EXAMPLE_IMAGE, TABLES, change_topic

OPS = ("r", "c", "u", "d")
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


# ---- decoding ---------------------------------------------------------------------------

def raw_text(messages: DataFrame) -> DataFrame:
    """topic, partition, offset and the value decoded as UTF-8 (invalid bytes as U+FFFD)."""
    return messages.select("topic", "partition", "offset", lenient_text("value").alias("json_str"))


def console_bodies(messages: DataFrame) -> DataFrame:
    """Per message: the row image when it is a non-empty object, else the whole message.

    Text that is not JSON passes through unchanged; a tombstone gives null.
    """
    env = with_envelope(messages)
    after = F.col("env.payload_after")
    usable_image = after.isNotNull() & after.startswith("{") & (after != "{}")
    body = F.when(usable_image, after).otherwise(lenient_text("value"))
    return env.select("topic", "partition", "offset", body.alias("body"))


def wrapped_images(messages: DataFrame) -> DataFrame:
    """Strict extraction: messages with a non-null ``payload.after``, with op and the image as JSON text."""
    env = with_envelope(messages)
    return keep_where(env, F.col("env.payload_after").isNotNull(),
                      ["topic", "partition", "offset", F.col("env.op").alias("op"),
                       F.col("env.payload_after").alias("after")])


def image_rows(messages: DataFrame, table: str | None = None, schema: str | None = None,
               timestamps: Sequence[str] | None = None, envelope: str = "auto",
               keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Parsed row images, one row per message that carries one.

    ``envelope="auto"`` takes ``payload.after`` of a wrapped envelope, else
    ``after`` of a bare one; ``"wrapped"`` only the former. Messages without
    an image are dropped; an empty image ``{}`` is kept and parses to nulls.
    The schema defaults to the table's image schema.
    """
    spec = TABLES.get(table or "", {})
    schema = schema or spec["image"]
    timestamps = list(timestamps if timestamps is not None else spec.get("timestamps", []))
    env = with_envelope(messages)
    image = F.col("env.payload_after") if envelope == "wrapped" else F.col("env.after")
    parsed = keep_where(env, image.isNotNull(), [*keep, typed_image(image, schema, timestamps).alias("_img")])
    return parsed.select(*keep, "_img.*")


def shared_schema_rows(messages: DataFrame) -> DataFrame:
    """Every strict image parsed with one example schema (id, name, email as text)."""
    return image_rows(messages, schema=EXAMPLE_IMAGE, timestamps=[], envelope="wrapped",
                      keep=("topic", "partition", "offset"))


# ---- events -----------------------------------------------------------------------------

def change_events(messages: DataFrame, table: str | Sequence[str]) -> DataFrame:
    """Envelope messages of one or more tables' topics with op, lsn and the entity id.

    The id is the image's id field for the message's table: ``before`` for
    deletes, ``after`` otherwise. Tombstones, invalid values and events
    without op, lsn or id are dropped. Several tables are read in one pass:
    the id field is chosen by topic. Columns: topic, partition, offset,
    timestamp, op, lsn, commit_ms, entity_id, before, after.
    """
    tables = [table] if isinstance(table, str) else list(table)
    id_of_topic = {change_topic(t): TABLES[t]["id"] for t in tables}
    env = with_envelope(messages.where(F.col("topic").isin(list(id_of_topic))))
    op, lsn = F.col("env.op"), F.col("env.lsn")
    source_image = F.when(op == "d", F.col("env.before")).otherwise(F.col("env.after"))
    id_fields = sorted(set(id_of_topic.values()))
    ids = F.from_json(source_image, ", ".join(f"{f} BIGINT" for f in id_fields), {"mode": "PERMISSIVE"})
    entity = None
    for topic, field in id_of_topic.items():
        entity = (F.when(F.col("topic") == topic, ids[field]) if entity is None
                  else entity.when(F.col("topic") == topic, ids[field]))
    with_id = env.withColumn("_id", entity)
    return keep_where(with_id, op.isNotNull() & lsn.isNotNull() & F.col("_id").isNotNull(), [
        "topic", "partition", "offset", "timestamp", op.alias("op"), lsn.alias("lsn"),
        F.col("env.commit_ms").alias("commit_ms"), F.col("_id").alias("entity_id"),
        F.col("env.before").alias("before"), F.col("env.after").alias("after")])


def latest_events(events: DataFrame) -> DataFrame:
    """The event with the highest lsn per entity: entity_id, lsn, op, after, commit_ms."""
    latest = events.groupBy("entity_id").agg(
        F.max(F.struct("lsn", "op", "after", "commit_ms")).alias("_l"))
    return latest.select("entity_id", "_l.*")


def current_state(events: DataFrame, table: str) -> DataFrame:
    """Current rows: the latest event per id by lsn, deletes removed, with ``last_lsn``."""
    spec = TABLES[table]
    latest = latest_events(events).where(F.col("op") != "d")
    return latest.select(typed_image(F.col("after"), spec["image"], spec["timestamps"]).alias("_r"),
                         F.col("lsn").alias("last_lsn")).select("_r.*", "last_lsn")


def upsert(target: DataFrame, events: DataFrame, table: str) -> DataFrame:
    """Merge the latest change per id into ``target``.

    Ids whose latest event is a delete are removed; ids with an image get
    exactly that image; ids without events keep their row. Deterministic,
    so applying the same changes again gives the same table.
    """
    spec = TABLES[table]
    key = spec["id"]
    columns = spec["columns"]
    latest = latest_events(events).select(
        F.col("entity_id").alias(key), "op",
        typed_image(F.col("after"), spec["image"], spec["timestamps"]).alias("_img"))
    merged = target.select(*columns).alias("t").join(latest.alias("c"), on=key, how="full_outer")
    has_event = F.col("c.op").isNotNull()
    out = merged.where(~has_event | (F.col("c.op") != "d")).select(
        *[(F.col(key) if c == key else F.when(has_event, F.col("c._img")[c]).otherwise(F.col(f"t.{c}"))).alias(c)
          for c in columns])
    return out


def distinct_events(events: DataFrame) -> DataFrame:
    """One event per (entity, lsn): redeliveries collapse."""
    return events.groupBy("entity_id", "lsn").agg(
        F.min(F.struct("op", "after", "commit_ms")).alias("_e")).select("entity_id", "lsn", "_e.*")


def version_history(events: DataFrame, table: str, columns: Sequence[str],
                    events_per_range: int = 500_000) -> DataFrame:
    """One row per version: each event with an image starts one, valid until the entity's next event.

    valid_from and valid_to are commit times (source.ts_ms) as timestamps.
    The next event is found per (entity, lsn range), with as many ranges as
    keep ``events_per_range`` events in each, so one entity with a huge
    history is spread over more tasks the longer it gets.
    """
    spec = TABLES[table]
    # Materialised once in the shared checkpoint folder: the range bounds, the
    # window and the boundary table all read it without parsing messages again.
    distinct = distinct_events(events).withColumn("valid_from", F.timestamp_millis("commit_ms")) \
        .checkpoint(eager=True)
    ranged = quantile_ranges(distinct, "lsn", "_range", -(-distinct.count() // events_per_range))
    with_next = next_in_key(ranged, ["entity_id"], "lsn", "valid_from", "valid_to", "_range")
    versions = with_next.where(F.col("op") != "d").select(
        "entity_id", "lsn", "valid_from", "valid_to",
        typed_image(F.col("after"), spec["image"], spec["timestamps"]).alias("_img"))
    return versions.select(
        F.col("entity_id").alias(spec["id"]), "lsn", *[F.col("_img")[c].alias(c) for c in columns],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


# ---- audits of the message log ------------------------------------------------------------

def _any_op() -> Column:
    """The op of a message read from ``payload.op`` or ``op``, also when other envelope fields do not fit.

    Values that parsed as an envelope object use the parsed op; only the rest
    are parsed again, schema-free.
    """
    v = F.try_parse_json(decoded_text("value"))
    return F.when(F.col("env.ok"), F.col("env.op")).otherwise(F.coalesce(
        F.try_variant_get(v, "$.payload.op", "string"), F.try_variant_get(v, "$.op", "string")))


def message_kinds(messages: DataFrame) -> DataFrame:
    """Messages per topic and kind: the envelope op, 'tombstone' for a null value, else 'other'."""
    env = with_envelope(messages)
    op = _any_op()
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(op.isin(*OPS), op).otherwise(F.lit("other")))
    return env.groupBy("topic", kind.alias("kind")).agg(F.count(F.lit(1)).alias("messages"))


def malformed(messages: DataFrame) -> DataFrame:
    """Unusable messages with a reason: invalid_json, not_envelope or empty_image. Tombstones are valid."""
    env = with_envelope(messages)
    # Values that parsed as an envelope object are valid JSON; only the rest
    # are parsed again, schema-free, to tell invalid JSON from other shapes.
    v = F.try_parse_json(decoded_text("value"))
    op = _any_op()
    reason = (F.when(F.col("value").isNull(), F.lit(None))
              .when(~F.col("env.ok") & v.isNull(), F.lit("invalid_json"))
              .when(op.isNull(), F.lit("not_envelope"))
              .when(op.isin("c", "r", "u") & (F.col("env.after") == "{}"), F.lit("empty_image")))
    flagged = env.withColumn("_reason", reason)
    return keep_where(flagged, F.col("_reason").isNotNull(),
                      ["topic", "partition", "offset", F.col("_reason").alias("reason")])


def redeliveries(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(copies, deduplicated) of the message log.

    Messages with equal topic, key bytes and value bytes (null equal to
    null) are copies. ``copies`` has one row per group of two or more: the
    first copy's partition and offset (lowest partition, then offset), the
    group size and the highest offset within that first partition.
    ``deduplicated`` keeps the first copy of every message, with its copy
    count and last offset.

    One grouping on the message bytes with partial aggregation: the minimum
    of (partition, offset) is the first copy and the minimum of (partition,
    -offset) the last copy in the same partition, so a message redelivered
    many times costs one row per map task in the shuffle.
    """
    groups = messages.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset", "timestamp", "timestampType")).alias("first"),
        F.min(F.struct(F.col("partition"), (-F.col("offset")).alias("neg_offset"))).alias("last"))
    copies = groups.where(F.col("copies") > 1).select(
        "topic", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        "copies", (-F.col("last.neg_offset")).alias("last_offset"))
    deduplicated = groups.select(
        "key", "value", "topic", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"), F.col("first.timestampType").alias("timestampType"),
        "copies", (-F.col("last.neg_offset")).alias("last_offset"))
    return copies, deduplicated


def copies_of(deduplicated: DataFrame) -> DataFrame:
    """The redelivery report from a deduplicated log written by :func:`redeliveries`."""
    return deduplicated.where(F.col("copies") > 1).select("topic", "partition", "offset", "copies", "last_offset")


def envelope_messages(messages: DataFrame) -> DataFrame:
    """Messages that parse as an envelope with op and source.ts_ms: adds op, lsn and commit_ms."""
    env = with_envelope(messages)
    return keep_where(env, F.col("env.op").isNotNull() & F.col("env.commit_ms").isNotNull(), [
        "topic", "partition", "offset", "timestamp", F.col("env.op").alias("op"),
        F.col("env.lsn").alias("lsn"), F.col("env.commit_ms").alias("commit_ms")])


def late_messages(messages: DataFrame, threshold_ms: int = 600_000, range_width: int = 100_000) -> DataFrame:
    """Messages committed more than ``threshold_ms`` before one delivered earlier in their partition."""
    env = envelope_messages(messages)
    seen = max_before(env, ["topic", "partition"], "offset", "commit_ms", "seen_ms",
                      F.floor(F.col("offset") / range_width))
    return seen.where(F.col("seen_ms") - F.col("commit_ms") > threshold_ms).select(
        "topic", "partition", "offset", F.col("commit_ms"), "seen_ms",
        (F.col("seen_ms") - F.col("commit_ms")).alias("lateness_ms"))


def delivery_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: messages, approximate p50/p95/p99 and exact maximum of broker time minus commit time."""
    env = envelope_messages(messages)
    lag = F.unix_millis("timestamp") - F.col("commit_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return env.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max(lag).alias("max_ms")) \
        .select("topic", "messages", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                F.col("_q")[2].alias("p99_ms"), "max_ms")


def topic_summary(messages: DataFrame) -> DataFrame:
    """Per topic: messages, distinct partitions, first and last offset."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("partition").alias("partitions"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def most_changed(events: DataFrame, k: int = 10, salts: int = 64) -> DataFrame:
    """Per topic, the ``k`` ids with most distinct changes (ties by smaller id).

    Two-stage top-k: the best ``k`` per (topic, hash salt of the id) first,
    then the best ``k`` of those per topic, so no task ranks a whole topic.
    """
    changes = events.groupBy("topic", "entity_id").agg(F.countDistinct("lsn").alias("changes"))
    order = [F.desc("changes"), F.asc("entity_id")]
    salted = changes.withColumn("_s", F.pmod(F.xxhash64("entity_id"), F.lit(salts)))
    pre = salted.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_s").orderBy(*order))) \
        .where(F.col("_r") <= k)
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("topic", "rank", "entity_id", "changes")


def distinct_keys(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per topic: exact distinct changes (lsn) and a HyperLogLog estimate of distinct ids.

    Two groupings joined by topic: in a single one, the distinct count would
    make every change carry a sketch of its own through the shuffle.
    """
    exact = events.groupBy("topic").agg(F.countDistinct("lsn").alias("events"))
    estimated = events.groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_k)).alias("entities"))
    return exact.join(estimated, on="topic")


# ---- producing events -------------------------------------------------------------------

def snapshot_events(rows: DataFrame, table: str) -> DataFrame:
    """One read event ('r', no before) per existing row, flattened as after_<column>."""
    return rows.select(F.lit(change_topic(table)).alias("topic"), F.lit("r").alias("op"),
                       F.lit(False).alias("has_before"),
                       *[F.col(c).alias(f"after_{c}") for c in TABLES[table]["columns"]])


def rows_as_json(rows: DataFrame) -> DataFrame:
    """Every row as a JSON object ``after``: nulls written out, NaN and infinities as null, times as text."""
    def plain(name: str, kind: str) -> Column:
        value = F.col(name)
        if kind in ("double", "float"):
            value = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
        return value.alias(name)

    return rows.select(F.to_json(F.struct(*[plain(*c) for c in rows.dtypes]), {
        "ignoreNullFields": "false", "timestampFormat": TIMESTAMP_TEXT, "timestampNTZFormat": TIMESTAMP_TEXT}).alias("after"))


def _distinct_snapshots(snapshots: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    return snapshots.select("snapshot_date", key, *values).dropDuplicates(["snapshot_date", key, *values])


def _snapshot_dates(snapshots: DataFrame, most: int = 100_000) -> DataFrame:
    """Every snapshot date with its number and its neighbours.

    There is one row per day of exports, so the table is sent to all tasks
    and snapshots aren't shuffled by date. Should there be more than ``most``
    days, Spark chooses the join.
    """
    order = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(order).alias("_i"), F.lag("snapshot_date").over(order).alias("_prev"),
        F.lead("snapshot_date").over(order).alias("_next"))
    return F.broadcast(dates) if dates.limit(most + 1).count() <= most else dates


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def diff_tables(old: DataFrame, new: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Net change events turning ``old`` into ``new`` (one row per key at most in each).

    op 'c' for keys only in ``new``, 'd' for keys only in ``old``, 'u' when
    any value differs (null equals null); equal rows give nothing. One full
    outer join on the key. Columns: key, op, before_<value>..., after_<value>...
    """
    values = list(values)
    o = old.select(key, *[F.col(v).alias(f"before_{v}") for v in values], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(v).alias(f"after_{v}") for v in values], F.lit(True).alias("_in_new"))
    return _diff_ops(o.join(n, on=key, how="full_outer"), [key], values)


def _diff_ops(pairs: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    changed = F.lit(False)
    for v in values:
        changed = changed | ~_same(F.col(f"before_{v}"), F.col(f"after_{v}"))
    op = (F.when(F.col("_in_old").isNull(), F.lit("c")).when(F.col("_in_new").isNull(), F.lit("d"))
          .when(changed, F.lit("u")))
    return pairs.withColumn("op", op).where(F.col("op").isNotNull()).select(
        *keys, "op", *[f"before_{v}" for v in values], *[f"after_{v}" for v in values])


def snapshot_diff(snapshots: DataFrame, key: str = "customer_id",
                  values: Sequence[str] = ("name", "email", "created_at")) -> DataFrame:
    """Net change events between consecutive snapshot dates.

    :func:`diff_tables` applied to every pair of consecutive dates at once:
    each row is keyed by the next date (as the old side) and by its own date
    (as the new side), so all pairs are one full outer join on
    (date, key). ``snapshot_date`` is the newer date; the first date yields
    no events.
    """
    values = list(values)
    rows = _distinct_snapshots(snapshots, key, values)
    tagged = rows.join(_snapshot_dates(snapshots), on="snapshot_date")
    old = tagged.where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("snapshot_date"), key, *[F.col(v).alias(f"before_{v}") for v in values],
        F.lit(True).alias("_in_old"))
    new = tagged.where(F.col("_prev").isNotNull()).select(
        "snapshot_date", key, *[F.col(v).alias(f"after_{v}") for v in values], F.lit(True).alias("_in_new"))
    pairs = old.join(new, on=["snapshot_date", key], how="full_outer")
    return _diff_ops(pairs, ["snapshot_date", key], values)


def route_events(events: DataFrame, schemas: Sequence[str] = (), tables: Sequence[str] = (),
                 prefix: str = "debezium") -> DataFrame:
    """Keep events of captured tables and name their topic ``<prefix>.<schema>.<table>``.

    Events carry ``schema`` and ``table``. A table is captured if ``schemas``
    lists its schema and ``tables`` its qualified name, both as exact text; an
    empty list admits all.
    """
    name = F.concat_ws(".", "schema", "table")
    if schemas:
        events = events.where(F.col("schema").isin(list(schemas)))
    if tables:
        events = events.where(name.isin(list(tables)))
    return events.withColumn("topic", F.concat_ws(".", F.lit(prefix), name))


def _row_json_struct(prefix: str, key: str, values: Sequence[str], types: dict[str, str]) -> Column:
    fields = [F.col(key).alias(key)]
    for v in values:
        c = F.col(f"{prefix}_{v}")
        if types.get(v, "").startswith("timestamp"):
            c = F.date_format(c, TIMESTAMP_TEXT)
        fields.append(c.alias(v))
    return F.struct(*fields)


def encode_events(events: DataFrame, table: str, key: str, values: Sequence[str], prefix: str = "debezium",
                  schema: str = "public", wrapped: bool = True) -> DataFrame:
    """Serialise change events as broker messages: topic, JSON key and JSON value as bytes.

    The value is the envelope ``{before, after, op, source: {schema, table}}``
    with nulls written out and timestamps as text; ``wrapped`` puts key and
    value under ``payload`` next to a ``schema`` description.
    """
    types = dict(events.dtypes)
    type_of = {v: types.get(f"after_{v}", types.get(f"before_{v}", "string")) for v in values}
    before = F.when(F.col("op") != "c", _row_json_struct("before", key, values, type_of))
    after = F.when(F.col("op") != "d", _row_json_struct("after", key, values, type_of))
    envelope = F.struct(before.alias("before"), after.alias("after"), F.col("op").alias("op"),
                        F.struct(F.lit(schema).alias("schema"), F.lit(table).alias("table")).alias("source"))
    key_obj = F.struct(F.col(key).alias(key))
    topic = f"{prefix}.{schema}.{table}"
    if wrapped:
        envelope = F.struct(F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional"),
                                     F.lit(f"{topic}.Envelope").alias("name")).alias("schema"),
                            envelope.alias("payload"))
        key_obj = F.struct(F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional")).alias("schema"),
                           key_obj.alias("payload"))
    opts = {"ignoreNullFields": "false"}
    return events.select(F.lit(topic).alias("topic"),
                         F.to_json(key_obj, opts).cast("binary").alias("key"),
                         F.to_json(envelope, opts).cast("binary").alias("value"))


def snapshot_versions(snapshots: DataFrame, key: str = "customer_id",
                      values: Sequence[str] = ("name", "email", "created_at")) -> DataFrame:
    """Maximal runs of consecutive snapshot dates with equal values, per id.

    valid_to is the first snapshot date after the run (null when the run
    reaches the last date). A window per id holds at most one row per
    snapshot date.
    """
    values = list(values)
    rows = _distinct_snapshots(snapshots, key, values)
    dates = _snapshot_dates(snapshots)
    indexed = rows.join(dates.select("snapshot_date", "_i"), on="snapshot_date")
    w = Window.partitionBy(key).orderBy("_i")
    prev_same = F.lit(True)
    for v in values:
        prev_same = prev_same & _same(F.col(v), F.lag(v).over(w))
    starts = (F.lag("_i").over(w).isNull() | (F.lag("_i").over(w) != F.col("_i") - 1) | ~prev_same)
    runs = indexed.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy(key, "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("_i").alias("_last"),
        *[F.first(v).alias(v) for v in values])
    following = dates.select(F.col("_i").alias("_after"), F.col("snapshot_date").alias("valid_to"))
    return versions.join(following, versions["_last"] + 1 == following["_after"], how="left").select(
        key, "valid_from", "valid_to", *values)


def reconcile(master: DataFrame, current: DataFrame, key: str, columns: Sequence[str],
              price: str = "price") -> DataFrame:
    """Classify every id of master or current: only_master, only_changes, same or different."""
    m = master.select(key, *[F.col(c).alias(f"m_{c}") for c in columns], F.lit(True).alias("_m"))
    c = current.select(key, *[F.col(x).alias(f"c_{x}") for x in columns], F.lit(True).alias("_c"))
    both = m.join(c, on=key, how="full_outer")
    diffs = F.filter(F.array(*[F.when(~_same(F.col(f"m_{x}"), F.col(f"c_{x}")), F.lit(x)) for x in columns]),
                     lambda x: x.isNotNull())
    in_both = F.col("_m").isNotNull() & F.col("_c").isNotNull()
    status = (F.when(F.col("_c").isNull(), F.lit("only_master")).when(F.col("_m").isNull(), F.lit("only_changes"))
              .when(F.size(diffs) == 0, F.lit("same")).otherwise(F.lit("different")))
    return both.select(key, status.alias("status"),
                       F.when(in_both, diffs).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
                       F.col(f"m_{price}").alias(f"master_{price}"), F.col(f"c_{price}").alias(f"current_{price}"))
