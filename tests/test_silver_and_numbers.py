"""Text-to-number rules, silver cleaning, typing and de-duplication on small built inputs."""

import datetime as dt

from tidewater.functions.numbers import decimal_number, integer_number, timestamp_value
from tidewater.operators.silver import (
    coerce_numbers,
    dedupe_orders,
    drop_incomplete_rows,
    orders_of_customer,
    preview,
    typed_orders,
)
from tidewater.schemas import BRONZE_ORDERS

NUMBER_CASES = [
    (" 3", 3.0), ("3.0", 3.0), ("1.2e3", 1200.0), ("-1", -1.0), ("+2.5", 2.5), (".5", 0.5), ("7.", 7.0),
    ("bad", None), ("NaN", None), ("inf", None), ("-Infinity", None), ("12,50", None), ("$40.00", None),
    ("1d", None), ("1e400", None), ("1O", None), ("", None), ("0x10", None), ("1_0", None), (None, None),
]


def test_decimal_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t STRING")
    got = [r[0] for r in df.select(decimal_number("t")).collect()]
    assert got == [v for _, v in NUMBER_CASES]


def test_integer_number(spark):
    cases = [(" 7 ", 7), ("+7", 7), ("-1", -1), ("3.0", None), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("1O", None), ("", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    assert [r[0] for r in df.select(integer_number("t")).collect()] == [v for _, v in cases]


def test_timestamp_value(spark):
    cases = [("2024-01-02 03:04:05.123456", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
             ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
             ("2024-13-01 00:00:00", None), ("2024-02-30 00:00:00.1", None),
             ("2024-01-02T03:04:05Z", None), ("02/01/2024", None), ("2024-01-02", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    assert [r[0] for r in df.select(timestamp_value("t")).collect()] == [v for _, v in cases]


def _landing(spark, lines):
    rows = [("orders.b1.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_number BIGINT, line STRING")


def test_drop_incomplete_keeps_repeats_and_text(spark):
    rows = [("1", "2", "3", "bad", "10.00", "x")] * 3 + [(None, "2", "3", "1", "1", "x")]
    df = spark.createDataFrame(rows, BRONZE_ORDERS)
    assert drop_incomplete_rows(df).count() == 3


def test_coerce_keeps_rows(spark):
    rows = [("1", "2", "3", " 3", "1.2e3", "d"), ("2", "2", "3", "bad", "$40.00", "d")]
    out = coerce_numbers(spark.createDataFrame(rows, BRONZE_ORDERS)).orderBy("order_id").collect()
    assert [(r["quantity"], r["total_price"]) for r in out] == [(3.0, 1200.0), (None, None)]
    assert out[1]["order_date"] == "d"


def test_typed_orders_names_first_bad_column(spark):
    rows = [
        (" 5 ", "1", "2", "-1", "10.5", "2024-01-01 00:00:00.5"),
        ("6", None, "2", "bad", "10.5", "2024-01-01 00:00:00"),
        ("7", "1", "2", "3", "NaN", "2024-01-01 00:00:00"),
        ("8", "1", "2", "3", "1", "2024-13-01 00:00:00"),
        ("9", "1", "2", "3.0", "1", "2024-01-01 00:00:00"),
    ]
    out = {r["order_id"]: r for r in typed_orders(spark.createDataFrame(rows, BRONZE_ORDERS)).collect()}
    assert out[5]["error"] is None and out[5]["quantity"] == -1
    assert out[6]["error"] == "customer_id"
    assert out[7]["error"] == "total_price"
    assert out[8]["error"] == "order_date"
    assert out[9]["error"] == "quantity"


def test_dedupe_orders(spark):
    rows = [("1", "a", "p", "1", "1", "d")] * 2 + [("2", "a", "p", "1", "1", "d"), ("2", "a", "p", "2", "1", "d"),
                                                   (" 1", "a", "p", "1", "1", "d")]
    kept, conflicting = dedupe_orders(spark.createDataFrame(rows, BRONZE_ORDERS))
    assert sorted((r["order_id"], r["copies"]) for r in kept.collect()) == [(" 1", 1), ("1", 2)]
    assert conflicting.count() == 2


def test_filter_pushes_customer_to_scan(spark, sf_small):
    silver = drop_incomplete_rows(spark.read.parquet(f"{sf_small}/bronze_orders.parquet"))
    plan = orders_of_customer(silver, "1", "2024-01-01", "2025-01-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(customer_id,1)" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,product_id:string" in plan


def test_preview_is_top_k(spark):
    df = spark.createDataFrame([(str(i),) for i in range(100)], "v STRING")
    out = preview(df, 3)
    assert [r[0] for r in out.collect()] == ["0", "1", "10"]
    assert "TakeOrderedAndProject" in out._jdf.queryExecution().executedPlan().toString()
