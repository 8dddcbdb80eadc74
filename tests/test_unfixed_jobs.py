"""Jobs without reference SQL, checked against answers computed directly from the stored tables."""

import json
import os

import pyarrow.parquet as pq
import pytest

from support import duck
from tidewater.plans.catalog import JOBS

FOLDERS = ["sf0.001", "odd"]

SILVER = ("SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"
          " AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL")


def _data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_all_suites_rule_by_rule(spark, folder):
    con = duck(_data(folder))
    con.execute(f"CREATE VIEW silver_orders AS {SILVER}")
    got = {r["rule_id"]: r for r in JOBS["validate_all_suites"](spark, _data(folder)).collect()}
    rules = con.execute("SELECT rule_id, expectation_type, kwargs, target_table FROM quality_rules").fetchall()
    assert set(got) == {r[0] for r in rules}
    for rule_id, kind, kwargs, target in rules:
        column = kwargs["column"]
        columns = [c[0] for c in con.execute(f"DESCRIBE {target}").fetchall()]
        row = got[rule_id]
        if kind not in ("expect_table_row_count_to_be_between", "expect_column_values_to_not_be_null",
                        "expect_column_values_to_be_unique"):
            assert (row["error"], row["success"], row["observed"]) == ("unsupported", False, None)
        elif kind != "expect_table_row_count_to_be_between" and column not in columns:
            assert (row["error"], row["success"], row["unexpected_count"]) == ("missing column", False, None)
        elif kind == "expect_table_row_count_to_be_between":
            n = con.execute(f"SELECT count(*) FROM {target}").fetchone()[0]
            lo, hi = kwargs["min_value"], kwargs["max_value"]
            assert row["observed"] == n and row["unexpected_count"] == 0
            assert row["success"] is ((lo is None or n >= lo) and (hi is None or n <= hi))
        elif kind == "expect_column_values_to_not_be_null":
            n = con.execute(f'SELECT count(*) FROM {target} WHERE "{column}" IS NULL').fetchone()[0]
            assert (row["observed"], row["unexpected_count"], row["success"]) == (n, n, n == 0)
        else:
            n = con.execute(f'SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {target} '
                            f'WHERE "{column}" IS NOT NULL GROUP BY "{column}" HAVING count(*) > 1)').fetchone()[0]
            assert (row["observed"], row["unexpected_count"], row["success"]) == (n, n, n == 0)


def _log(folder):
    return pq.read_table(os.path.join(_data(folder), "change_log.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_tap_decodes_every_message(spark, folder):
    expected = {(m["topic"], m["partition"], m["offset"]): (None if m["value"] is None else
                                                             m["value"].decode("utf-8", "replace"))
                for m in _log(folder) if m["topic"].startswith("debezium.public.") }
    got = {(r["topic"], r["partition"], r["offset"]): r["json_str"]
           for r in JOBS["tap_raw_changes"](spark, _data(folder)).collect()}
    assert got == expected


def _console_body(value: bytes | None):
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    try:
        msg = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return ("text", text)
    after = msg.get("payload", {}).get("after") if isinstance(msg, dict) and isinstance(msg.get("payload"), dict) \
        else None
    if isinstance(after, dict) and after:
        return ("json", after)
    return ("json", msg)


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_inventory_laws(spark, folder):
    inventory = JOBS["lake_file_inventory"](spark, _data(folder)).collect()
    silver_rows = duck(_data(folder)).execute(f"SELECT count(*) FROM ({SILVER})").fetchone()[0]
    assert inventory and sum(r["rows"] for r in inventory) == silver_rows
    assert len({r["file_name"] for r in inventory}) == len(inventory)
    assert all(r["bytes"] > 0 and r["file_name"].endswith(".parquet") for r in inventory)


def test_file_inventory_fails_without_files(spark, tmp_path):
    from tidewater.sources import lake
    with pytest.raises(FileNotFoundError):
        lake.file_inventory(spark, str(tmp_path / "nothing"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        lake.file_inventory(spark, str(tmp_path / "empty"))


def test_run_log_matches_evaluation(spark, sf_small):
    run = JOBS["log_training_run"](spark, sf_small).collect()
    assert len(run) == 1
    row = run[0]
    metrics = JOBS["evaluate_order_line"](spark, sf_small).first()
    assert row["experiment"] == "orders-mvp" and row["run_name"] == "linreg_quantity_to_total_price"
    assert row["params"] == {"model_type": "LinearRegression", "feature": "quantity", "target": "total_price"}
    assert row["metrics"]["rmse"] == pytest.approx(metrics["rmse"], rel=1e-12)
    assert row["metrics"]["r2"] == pytest.approx(metrics["r2"], rel=1e-9, abs=1e-12)
    assert row["model_name"] == "orders_mvp_model" and row["run_id"]
    usable = JOBS["training_frame"](spark, sf_small).count()
    assert row["rows_used"] == usable


def test_first_file_sample_reads_one_file(spark, sf_small, tmp_path):
    from tidewater.plans import orders
    from tidewater.sources import lake
    silver_path = str(tmp_path / "silver")
    # Two files, so the sample is a strict part of the table.
    orders.silver(spark, sf_small).repartition(2).write.parquet(silver_path)
    first = sorted(lake.file_inventory(spark, silver_path).collect(), key=lambda r: r["file_name"])[0]
    sampled = lake.sample_files(spark, silver_path, max_files=1)
    assert sampled.count() == first["rows"]
    rows = {r["rule"]: r for r in orders.validate_first_file_sample(spark, sf_small).collect()}
    assert rows["expect_table_row_count_to_be_between"]["success"] is True


def test_silver_rerun_replaces_the_table(spark, sf_small, tmp_path):
    from tidewater.plans import orders
    path = str(tmp_path / "silver")
    first = sorted(map(tuple, orders.bronze_to_silver_orders(spark, sf_small, silver_path=path).collect()))
    second = sorted(map(tuple, orders.bronze_to_silver_orders(spark, sf_small, silver_path=path).collect()))
    assert first == second and len(first) == orders.silver(spark, sf_small).count()
