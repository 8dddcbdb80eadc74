"""Physical plans keep the properties the jobs rely on at scale."""

import re

from tidewater.operators import changes as cdc
from tidewater.plans import changes, orders


def _plan(df) -> str:
    """The executed plan; for an adaptive plan that has run, only its final part."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_change_messages_are_parsed_once(spark, sf_small):
    plan = _plan(cdc.change_events(changes.messages(spark, sf_small), "orders"))
    assert plan.count("from_json(StructField(payload") == 1
    assert "Generate inline" in plan


def test_latest_state_is_partially_aggregated(spark, sf_small):
    plan = _plan(cdc.current_state(changes.events(spark, sf_small, "products"), "products"))
    assert re.search(r"partial_max\(struct\(lsn", plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_suite_scans_silver_once(spark, sf_small):
    df = orders.suite_results(spark, sf_small)
    df.collect()
    plan = _plan(df)
    assert plan.count("bronze_orders.parquet") == 1


def test_gate_is_one_grouping(spark, sf_small):
    plan = _plan(orders.gate_silver_orders(spark, sf_small))
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_reports_pre_aggregate_before_joining(spark, sf_small):
    df = orders.daily_revenue_by_category(spark, sf_small)
    df.collect()
    plan = _plan(df)
    join = plan.find("Join")
    assert join >= 0 and plan.find("partial_sum", join) > 0


def test_split_is_one_narrow_pass(spark, sf_small):
    plan = _plan(orders.split_training_orders(spark, sf_small))
    assert "Join" not in plan and "Exchange" not in plan
    assert plan.count("bronze_orders.parquet") == 1


def test_snapshots_are_not_shuffled_by_date(spark, sf_small):
    for job in (changes.diff_customer_snapshots, changes.customer_snapshot_versions):
        df = job(spark, sf_small)
        df.collect()
        assert "BroadcastHashJoin [snapshot_date" in _plan(df)


def test_distinct_keys_shuffle_one_sketch_per_topic(spark, sf_small):
    df = changes.approx_distinct_keys_per_topic(spark, sf_small)
    df.collect()
    for line in _plan(df).splitlines():
        if "partial_hll_sketch_agg" in line:
            assert "lsn" not in line.split("functions=")[0]
