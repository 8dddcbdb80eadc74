"""Change-capture decoding, state and history on small made-up message logs, checked by brute force."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tidewater.functions.envelope import with_envelope
from tidewater.operators import changes as cdc
from tidewater.operators.ordered import max_before, next_in_key, quantile_ranges
from tidewater.schemas import KAFKA_RECORD

# Message values below are made up for the tests.
ENVELOPE_CASES = [
    # value, kept by strict (wrapped) extraction, kept by auto extraction, console body is the image
    ('{"payload":{"after":{"k":1,"name":"a"}}}', True, True, True),
    ('{"payload":{"after":null}}', False, False, False),
    ('{"after":{"k":1}}', False, True, False),
    ('{"payload":{"after":{}}}', True, True, False),
    ('{"payload":null}', False, False, False),
    ("[1]", False, False, False),
    ("oops", False, False, False),
    (None, False, False, False),
]


def _messages(spark, values, topic="debezium.public.orders"):
    rows = [(b"k", None if v is None else v.encode() if isinstance(v, str) else v, topic, 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, KAFKA_RECORD).withColumn("timestamp", F.timestamp_seconds(F.col("offset")))


def test_envelope_cases(spark):
    msgs = _messages(spark, [c[0] for c in ENVELOPE_CASES])
    strict = {r["offset"] for r in cdc.wrapped_images(msgs).collect()}
    auto = {r["offset"] for r in cdc.image_rows(msgs, schema="k BIGINT, name STRING", timestamps=[]).collect()}
    bodies = {r["offset"]: r["body"] for r in cdc.console_bodies(msgs).collect()}
    for i, (value, in_strict, in_auto, image_body) in enumerate(ENVELOPE_CASES):
        assert (i in strict) is in_strict, value
        assert (i in auto) is in_auto, value
        if value is None:
            assert bodies[i] is None
        elif image_body:
            assert json.loads(bodies[i]) == json.loads(value)["payload"]["after"]
        else:
            assert bodies[i] == value


def test_invalid_utf8_is_replaced_and_reported(spark):
    # Made-up corrupted bytes.
    msgs = _messages(spark, [b'{"a":"\xff"}', b'{"op":"c","after":{}}'], topic="debezium.public.orders")
    text = {r["offset"]: r["json_str"] for r in cdc.raw_text(msgs).collect()}
    assert text[0] == '{"a":"�"}'
    reasons = {r["offset"]: r["reason"] for r in cdc.malformed(msgs).collect()}
    assert reasons == {0: "invalid_json", 1: "empty_image"}


def _order_value(op, oid, lsn, qty, wrapped, ts=1_750_000_000_000):
    image = {"order_id": oid, "customer_id": 1, "product_id": 2, "quantity": qty, "total_price": 10.5,
             "order_date": "2025-06-01 10:00:00.000001"}
    env = {"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op,
           "source": {"lsn": lsn, "ts_ms": ts + lsn}, "ts_ms": ts}
    return json.dumps({"schema": {}, "payload": env} if wrapped else env)


def _random_log(seed=1, n=200):
    rng = random.Random(seed)
    events, lsn = [], 0
    for _ in range(n):
        lsn += rng.randint(1, 5)
        events.append((rng.choice("cud"), rng.randint(1, 12), lsn, rng.randint(1, 5)))
    log = []
    for op, oid, lsn, qty in events:
        log.append(_order_value(op, oid, lsn, qty, rng.random() < 0.5))
        if rng.random() < 0.1:
            log.append(log[-1])
        if rng.random() < 0.05:
            log.append(None)
    rng.shuffle(log)
    return events, log


def _expected_state(events):
    latest = {}
    for op, oid, lsn, qty in events:
        if oid not in latest or lsn > latest[oid][1]:
            latest[oid] = (op, lsn, qty)
    return {oid: (lsn, qty) for oid, (op, lsn, qty) in latest.items() if op != "d"}


def test_current_state_matches_brute_force(spark):
    events, log = _random_log()
    msgs = _messages(spark, log)
    state = cdc.current_state(cdc.change_events(msgs, "orders"), "orders").collect()
    assert {r["order_id"]: (r["last_lsn"], r["quantity"]) for r in state} == _expected_state(events)


def test_upsert_is_idempotent(spark):
    events, log = _random_log(seed=2)
    msgs = _messages(spark, log)
    target = spark.createDataFrame([(i, 7, 7, 7, 1.0, None) for i in range(8, 20)],
                                   "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity BIGINT, "
                                   "total_price DOUBLE, order_date TIMESTAMP_NTZ")
    ev = cdc.change_events(msgs, "orders")
    once = cdc.upsert(target, ev, "orders")
    twice = cdc.upsert(once, ev, "orders")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    state = _expected_state(events)
    touched = {oid for _, oid, _, _ in events}
    expected_ids = set(state) | {i for i in range(8, 20) if i not in touched}
    assert {r["order_id"] for r in once.collect()} == expected_ids


def test_next_in_key_across_ranges(spark):
    rng = random.Random(4)
    # Made-up keyed sequence: key 0 is hot.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 5), i, i * 10) for i in range(400)]
    df = spark.createDataFrame(rows, "k INT, o BIGINT, v BIGINT")
    ranged = quantile_ranges(df, "o", "r", ranges=16)
    # The hot key is spread over many (key, range) groups, and none holds more than a small share.
    hot = ranged.where("k = 0").groupBy("r").count().collect()
    assert len(hot) >= 12 and max(r["count"] for r in hot) <= 0.15 * sum(r["count"] for r in hot)
    got = {r["o"]: r["nxt"] for r in next_in_key(ranged, ["k"], "o", "v", "nxt", "r").collect()}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for seq in by_key.values():
        seq.sort()
        for (o, _), nxt in zip(seq, seq[1:] + [(None, None)]):
            assert got[o] == nxt[1]


def test_max_before_across_ranges(spark):
    rng = random.Random(9)
    rows = [("t", p, o, rng.randint(0, 1000)) for p in range(2) for o in range(60)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, v BIGINT")
    got = {(r["partition"], r["offset"]): r["m"] for r in max_before(df, ["topic", "partition"], "offset", "v", "m", F.floor(F.col("offset") / 7)).collect()}
    for p in range(2):
        seen = None
        for _, _, o, v in [r for r in rows if r[1] == p]:
            assert got[(p, o)] == seen
            seen = v if seen is None else max(seen, v)


def test_most_changed_two_stage_top_k(spark):
    rng = random.Random(5)
    rows = [("t", rng.randint(1, 60), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "topic STRING, entity_id BIGINT, lsn BIGINT")
    got = [(r["rank"], r["entity_id"], r["changes"]) for r in cdc.most_changed(df, k=10, salts=8).orderBy("rank").collect()]
    counts = {}
    for _, e, _ in rows:
        counts[e] = counts.get(e, 0) + 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(i + 1, e, c) for i, (e, c) in enumerate(best)]


def _snapshots(spark):
    # Made-up daily exports: customer 1 changes email case, 2 disappears and returns, 3 is new, 4 is deleted.
    rows = [
        ("2025-06-01", 1, "A", "a@x"), ("2025-06-01", 2, "B", "b@x"), ("2025-06-01", 4, "D", None),
        ("2025-06-01", 4, "D", None),
        ("2025-06-02", 1, "A", "A@x"), ("2025-06-02", 3, "C", "c@x"), ("2025-06-02", 4, "D", None),
        ("2025-06-03", 1, "A", "A@x"), ("2025-06-03", 2, "B", "b@x"), ("2025-06-03", 3, None, "c@x"),
    ]
    return spark.createDataFrame(rows, "snapshot_date STRING, customer_id BIGINT, name STRING, email STRING") \
        .withColumn("snapshot_date", F.to_date("snapshot_date")).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))


def test_snapshot_diff_applies_to_new_day(spark):
    snaps = _snapshots(spark)
    diff = cdc.snapshot_diff(snaps).collect()
    ops = {(str(r["snapshot_date"]), r["customer_id"]): r["op"] for r in diff}
    assert ops == {("2025-06-02", 1): "u", ("2025-06-02", 2): "d", ("2025-06-02", 3): "c",
                   ("2025-06-03", 2): "c", ("2025-06-03", 3): "u", ("2025-06-03", 4): "d"}
    days = {}
    for r in snaps.dropDuplicates().collect():
        days.setdefault(str(r["snapshot_date"]), {})[r["customer_id"]] = (r["name"], r["email"])
    state = dict(days["2025-06-01"])
    for day in ("2025-06-02", "2025-06-03"):
        for r in [r for r in diff if str(r["snapshot_date"]) == day]:
            if r["op"] == "d":
                del state[r["customer_id"]]
            else:
                state[r["customer_id"]] = (r["after_name"], r["after_email"])
        assert state == days[day]


def test_snapshot_versions(spark):
    got = sorted((r["customer_id"], str(r["valid_from"]), str(r["valid_to"]), r["email"])
                 for r in cdc.snapshot_versions(_snapshots(spark)).collect())
    assert got == [(1, "2025-06-01", "2025-06-02", "a@x"), (1, "2025-06-02", "None", "A@x"),
                   (2, "2025-06-01", "2025-06-02", "b@x"), (2, "2025-06-03", "None", "b@x"),
                   (3, "2025-06-02", "2025-06-03", "c@x"), (3, "2025-06-03", "None", "c@x"),
                   (4, "2025-06-01", "2025-06-03", None)]


@pytest.mark.parametrize("wrapped", [True, False])
def test_encoded_events_parse_back(spark, wrapped):
    diff = cdc.snapshot_diff(_snapshots(spark))
    encoded = cdc.encode_events(diff, "customers", "customer_id", ["name", "email", "created_at"], wrapped=wrapped)
    by_key = {}
    for r in encoded.collect():
        value = json.loads(bytes(r["value"]))
        key = json.loads(bytes(r["key"]))
        env = value["payload"] if wrapped else value
        cid = (key["payload"] if wrapped else key)["customer_id"]
        assert r["topic"] == "debezium.public.customers"
        assert env["source"] == {"schema": "public", "table": "customers"} and "after" in env and "before" in env
        by_key.setdefault(cid, []).append(env["op"])
    assert sorted(by_key) == [1, 2, 3, 4]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_rows_strategy = st.dictionaries(st.integers(0, 30), st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2)),
                                 max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=_rows_strategy, new=_rows_strategy)
def test_diff_tables_applied_to_old_gives_new(spark, old, new):
    schema = "k BIGINT, name STRING, n INT"
    o = spark.createDataFrame([(k, *v) for k, v in old.items()], schema)
    n = spark.createDataFrame([(k, *v) for k, v in new.items()], schema)
    state = dict(old)
    for r in cdc.diff_tables(o, n, "k", ["name", "n"]).collect():
        if r["op"] == "d":
            del state[r["k"]]
        else:
            assert (r["op"] == "c") == (r["k"] not in old)
            state[r["k"]] = (r["after_name"], r["after_n"])
    assert state == new


def test_route_events(spark):
    events = spark.createDataFrame([(s, t) for s in ("public", "backup") for t in ("orders", "customers")],
                                   "schema STRING, table STRING")

    def topics(*lists):
        return sorted(r["topic"] for r in cdc.route_events(events, *lists).collect())

    assert topics(["public"], ["public.orders", "backup.orders"]) == ["debezium.public.orders"]
    assert topics([], ["backup.orders"]) == ["debezium.backup.orders"]
    assert len(topics()) == 4



def test_op_counts_read_the_op_of_ill_typed_envelopes(spark):
    # Made-up messages: the second has a text lsn, the third is a heartbeat, the fourth is cut short.
    msgs = _messages(spark, ['{"op":"c","source":{"lsn":1},"after":{"order_id":1}}',
                             '{"op":"u","source":{"lsn":"x"},"after":{"order_id":1}}',
                             '{"ts_ms": 5}', '{"op":"d", "bef', None])
    kinds = {r["kind"]: r["messages"] for r in cdc.message_kinds(msgs).collect()}
    assert kinds == {"c": 1, "u": 1, "other": 2, "tombstone": 1}


def test_text_after_the_value_and_single_quotes_are_not_json(spark):
    # Deliberately broken messages, made up for the test.
    good = '{"after": {"order_id": 1}, "op": "c", "source": {"lsn": 1}}'
    texts = [good, good + " x", good + good, good.replace('"', "'"), " " + good + " "]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i INT, value BINARY")
    ok = [r["ok"] for r in with_envelope(df).orderBy("i").select("env.ok").collect()]
    assert ok == [True, False, False, False, True]
