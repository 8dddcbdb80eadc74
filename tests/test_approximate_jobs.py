"""Approximate and unfixed-output jobs checked against exact answers computed in DuckDB."""

import math
import os

import pytest
from pyspark.sql import functions as F

from support import duck
from tidewater.plans import changes
from tidewater.plans.catalog import JOBS

TYPED = """
WITH t AS (SELECT
  CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id,
  CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity,
  CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price,
  CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
       THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date
  FROM bronze_orders),
 typed AS (SELECT * FROM t WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
   AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL)
"""

FOLDERS = ["sf0.001", "odd", "sf0.01", "sf0.1"]


def _data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_per_day(spark, folder):
    exact = dict(duck(_data(folder)).execute(
        TYPED + "SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) FROM typed GROUP BY 1").fetchall())
    got = {r["order_day"]: r["customers"] for r in JOBS["approx_distinct_customers_per_day"](spark, _data(folder)).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.1 * n


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_total_quantiles(spark, folder):
    rows = duck(_data(folder)).execute(
        TYPED + "SELECT p.category, t.total_price FROM typed t LEFT JOIN shop_products p USING (product_id)").fetchall()
    groups = {}
    for cat, price in rows:
        groups.setdefault(cat, []).append(price)
    got = {r["category"]: r for r in JOBS["approx_order_total_quantiles"](spark, _data(folder)).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        assert got[cat]["lines"] == len(values)
        assert _rank_ok(values, got[cat]["p50"], 0.5) and _rank_ok(values, got[cat]["p90"], 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_lag(spark, folder):
    con = duck(_data(folder))
    rows = con.execute("""
      WITH m AS (SELECT topic, "timestamp", try(decode(value)) AS txt FROM change_log WHERE regexp_full_match(topic, 'debezium.public.*')),
       j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
       e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j)
      SELECT topic, epoch_us("timestamp") // 1000 - json_extract(env, '$.source.ts_ms')::BIGINT AS lag FROM e
      WHERE json_extract_string(env, '$.op') IS NOT NULL AND json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT')""").fetchall()
    groups = {}
    for topic, lag in rows:
        groups.setdefault(topic, []).append(lag)
    got = {r["topic"]: r for r in JOBS["change_delivery_lag"](spark, _data(folder)).collect()}
    assert set(got) == set(groups)
    for topic, values in groups.items():
        values.sort()
        row = got[topic]
        assert row["messages"] == len(values) and row["max_ms"] == values[-1]
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(values, row[col], q), (topic, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_per_topic(spark, folder):
    got = {r["topic"]: r for r in JOBS["approx_distinct_keys_per_topic"](spark, _data(folder)).collect()}
    events = None
    for table in ("customers", "products", "orders"):
        ev = changes.events(spark, _data(folder), table)
        events = ev if events is None else events.unionByName(ev)
    true_counts = {r["topic"]: (r["e"], r["k"]) for r in events.groupBy("topic").agg(
        F.countDistinct("lsn").alias("e"), F.countDistinct("entity_id").alias("k")).collect()}
    assert set(got) == set(true_counts)
    for topic, (events_n, entities_n) in true_counts.items():
        assert got[topic]["events"] == events_n
        assert abs(got[topic]["entities"] - entities_n) <= 0.05 * entities_n
