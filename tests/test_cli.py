"""The command line, run in-process against the test session."""

import os

from tidewater.operators import quality
from tidewater.plans import jobs as cli


def test_list(capsys):
    assert cli.main(["list"]) == 0
    assert "gate_silver_orders:" in capsys.readouterr().out


def test_run_gate_exit_status_follows_the_gate(spark, sf_small):
    passed = quality.gate(spark.read.parquet(f"{sf_small}/bronze_orders.parquet").dropna()).first()["passed"]
    assert cli.main(["run", "gate_silver_orders", "--data-dir", sf_small]) == (0 if passed else 1)


def test_land_changes(spark, sf_small, tmp_path):
    lake = str(tmp_path / "lake")
    assert cli.main(["land-changes", "--folder", sf_small, "--glob", "change_log.parquet", "--lake", lake,
                     "--checkpoint", str(tmp_path / "ckpt")]) == 0
    assert sorted(os.listdir(lake)) == ["customers", "orders", "products"]


def test_suite_is_reported_before_the_gate_fails(spark, tmp_path, capsys):
    from tidewater.plans import jobs, orders
    silver, suite = str(tmp_path / "silver"), tmp_path / "suite.json"
    spark.createDataFrame([("1",), ("1",)], "order_id STRING").write.parquet(silver)
    suite.write_text(orders.DEFAULT_SUITE_JSON)
    assert jobs.main(["validate-silver", "--silver", silver, "--suite", str(suite)]) == 1
    printed = capsys.readouterr().out
    assert "suite failed" in printed and "expect_column_values_to_be_unique" in printed
