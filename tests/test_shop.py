"""Jobs that join the export, the change log and the recorded runs, against plain Python answers."""

import json

import numpy as np
import pytest

from tidewater.operators import erasure


def _messages(spark, values, key='{"customer_id": 1}', topic="debezium.public.customers"):
    rows = [(key.encode(), v if v is None else v.encode(), topic, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT").selectExpr(
        "*", "current_timestamp() AS timestamp", "0 AS timestampType")


def test_erasure_blanks_names_and_nothing_else(spark):
    # Made-up people and deliberately broken messages.
    image = {"customer_id": 2, "name": "Ann Ample", "email": "ann@example.com", "created_at": None}
    values = [json.dumps({"schema": {"name": "x"}, "payload": {"before": image, "after": None, "op": "d"}}),
              json.dumps({"before": None, "after": {**image, "customer_id": 3}, "op": "c"}), '{"name": "Ann', None]
    messages = _messages(spark, values)
    gone = spark.createDataFrame([(2,)], "entity_id BIGINT")
    rows = {r["offset"]: r for r in erasure.erase_from_messages(messages, gone).collect()}
    assert [rows[i]["erased"] for i in range(4)] == [True, False, False, False]
    blank = json.loads(rows[0]["value"])
    assert blank["payload"]["before"] == {**image, "name": None, "email": None} and blank["schema"] == {"name": "x"}
    assert bytes(rows[1]["value"]) == values[1].encode()
    by_key = spark.createDataFrame([(1,)], "entity_id BIGINT")
    erased = erasure.erase_from_messages(messages, by_key)
    rows = {r["offset"]: r for r in erased.collect()}
    assert [rows[i]["erased"] for i in range(4)] == [True, True, True, False]
    assert rows[2]["value"] is None
    again = {r["offset"]: r["value"] for r in erasure.erase_from_messages(erased.drop("erased"), by_key).collect()}
    assert again == {i: r["value"] for i, r in rows.items()}
