"""Quality rules and the fail-fast gate on their key cases."""

import pytest

from tidewater.operators import quality
from tidewater.operators.quality import NOT_NULL, ROW_COUNT, UNIQUE, Rule


def _suite(column="order_id", target="t"):
    return [Rule(1, "default", 1, ROW_COUNT, None, 1, None, target),
            Rule(2, "default", 2, NOT_NULL, column, None, None, target),
            Rule(3, "default", 3, UNIQUE, column, None, None, target)]


CASES = [
    # keys, (row count ok, null count, unique bad rows), gate stop
    (["1", "2", "3"], (True, 0, 0), None),
    ([], (False, 0, 0), "row_count"),
    (["1", None, None], (True, 2, 0), "not_null"),
    (["1", "1", "2"], (True, 0, 2), "unique"),
    (["1", "1", None], (True, 1, 2), "not_null"),
    (["1", "01"], (True, 0, 0), None),
    (["1", " 1"], (True, 0, 0), None),
]


@pytest.mark.parametrize("keys,expected,stop", CASES)
def test_suite_and_gate(spark, keys, expected, stop):
    df = spark.createDataFrame([(k, "x") for k in keys], "order_id STRING, other STRING")
    rows = {r["rule_id"]: r for r in quality.evaluate_rules(spark, _suite(), {"t": df}).collect()}
    assert rows[1]["success"] is expected[0] and rows[1]["observed"] == len(keys)
    assert rows[2]["unexpected_count"] == expected[1] and rows[2]["success"] is (expected[1] == 0)
    assert rows[3]["unexpected_count"] == expected[2] and rows[3]["success"] is (expected[2] == 0)
    gate = quality.gate(df).first()
    assert gate["failed_check"] == stop and gate["passed"] is (stop is None)
    if stop is None:
        quality.enforce_gate(quality.gate(df))
    else:
        with pytest.raises(quality.GateFailed):
            quality.enforce_gate(quality.gate(df))


def test_gate_falls_back_to_first_column(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "code STRING, n INT")
    row = quality.gate(df).first()
    assert row["key_column"] == "code" and row["failed_check"] == "unique" and row["bad_rows"] == 2


def test_duplicates_across_files_are_found(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("1",)], "order_id STRING").write.parquet(path)
    spark.createDataFrame([("1",)], "order_id STRING").write.mode("append").parquet(path)
    assert quality.gate(spark.read.parquet(path)).first()["failed_check"] == "unique"


def test_unsupported_and_missing_column(spark):
    df = spark.createDataFrame([(1.0,)], "price DOUBLE")
    rules = [Rule(1, "s", 1, "expect_column_mean_to_be_between", "price", 1, 2, "t"),
             Rule(2, "s", 2, NOT_NULL, "order_total", None, None, "t"),
             Rule(3, "s", 3, ROW_COUNT, None, 1, 1, "t")]
    rows = {r["rule_id"]: r for r in quality.evaluate_rules(spark, rules, {"t": df}).collect()}
    assert rows[1]["error"] == "unsupported" and rows[1]["success"] is False and rows[1]["observed"] is None
    assert rows[2]["error"] == "missing column" and rows[2]["unexpected_count"] is None
    assert rows[3]["success"] is True and rows[3]["error"] is None


def test_suite_from_json(spark):
    text = ('{"expectation_suite_name": "default", "expectations": ['
            '{"expectation_type": "expect_table_row_count_to_be_between", "kwargs": {"min_value": 1}},'
            '{"expectation_type": "expect_column_values_to_be_unique", "kwargs": {"column": "order_id"}}]}')
    rules = quality.rules_from_suite_json(text, "t")
    df = spark.createDataFrame([("1",), ("2",)], "order_id STRING")
    assert quality.suite_verdict(quality.evaluate_rules(spark, rules, {"t": df}))


def test_history_keeps_earlier_runs(spark, tmp_path):
    history = str(tmp_path / "history")
    df = spark.createDataFrame([("1",), ("1",)], "order_id STRING")
    failing = quality.evaluate_rules(spark, _suite(), {"t": df})
    passing = quality.evaluate_rules(spark, _suite(), {"t": df.limit(1)})
    quality.append_validation_run(failing, 1, history)
    quality.append_validation_run(passing, 2, history)
    quality.append_validation_run(passing, 2, history)
    report = {r["run_id"]: r for r in quality.validation_report(spark.read.parquet(history)).collect()}
    assert report[1]["passed"] is False and report[1]["failed_rule_ids"] == [3] and report[1]["rules"] == 3
    assert report[2]["passed"] is True and report[2]["rules"] == 3
