"""Jobs on tables without (usable) rows return a defined result."""

import pytest

from tidewater.operators import erasure
from tidewater.plans.catalog import JOBS
from tidewater.schemas import BRONZE_ORDERS, KAFKA_RECORD


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in {"bronze_orders": BRONZE_ORDERS, "change_log": KAFKA_RECORD}.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", ["score_orders_with_line", "store_and_reload_model",
                                   "cluster_order_files"])
def test_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == 0


def test_one_row_without_a_line(spark, empty_dir):
    assert tuple(JOBS["evaluate_order_line"](spark, empty_dir).first())[:2] == (0, None)
    assert tuple(JOBS["fit_order_total_iterative"](spark, empty_dir).first()) == (0, None, None, 0)


def test_a_single_order_has_no_prediction(spark, tmp_path):
    row = ("1", "2", "3", "4", "5.0", "2024-01-01 00:00:00")
    spark.createDataFrame([row], BRONZE_ORDERS).write.parquet(str(tmp_path / "bronze_orders.parquet"))
    for name in ("score_orders_with_line", "store_and_reload_model"):
        assert [tuple(r) for r in JOBS[name](spark, str(tmp_path)).collect()] == [("1", 4.0, 5.0, None, True)]


def test_constants_that_are_not_json_are_refused():
    assert erasure._blanked('{"before": {"customer_id": 1, "name": NaN}}') is None
    assert erasure._blanked('{"after": {"name": "x"}}') == '{"after": {"name": null}}'
