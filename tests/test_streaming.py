"""Streaming jobs on a folder source fed file by file: restarts, replays and multi-batch merges."""

import json

import pytest

from pyspark.sql import functions as F
from tidewater.plans.catalog import JOBS
from tidewater.schemas import KAFKA_RECORD


def _value(op, oid, lsn, qty, ts_ms):
    # Made-up change envelope.
    image = {"order_id": oid, "customer_id": 1, "product_id": 2, "quantity": qty, "total_price": 9.5,
             "order_date": "2025-06-01 10:00:00.000001"}
    return json.dumps({"payload": {"before": image if op == "d" else None, "after": None if op == "d" else image,
                                   "op": op, "source": {"lsn": lsn, "ts_ms": ts_ms}}})


def _arrive(spark, inbox, rows):
    """Append one file of messages (partition, offset, op, id, lsn, qty, commit ms) to the inbox folder."""
    data = [(b"k", _value(op, oid, lsn, qty, ts).encode(), "debezium.public.orders", p, o, None, 0)
            for p, o, op, oid, lsn, qty, ts in rows]
    df = spark.createDataFrame(data, KAFKA_RECORD).withColumn("timestamp", F.timestamp_millis(F.lit(1_750_000_000_000)))
    df.coalesce(1).write.mode("append").parquet(inbox)


@pytest.fixture(scope="module")
def log_in_files(spark, sf_small, tmp_path_factory):
    """A folder whose change log is stored in several files, with the messages of the small one."""
    folder = tmp_path_factory.mktemp("log_in_files")
    spark.read.parquet(f"{sf_small}/change_log.parquet").repartition(3).write.parquet(str(folder / "change_log.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", [ "change_op_counts"])
def test_a_change_log_in_several_files_is_read_whole(spark, sf_small, log_in_files, name):
    expected = sorted(map(repr, JOBS[name](spark, sf_small).collect()))
    assert expected and sorted(map(repr, JOBS[name](spark, log_in_files).collect())) == expected
