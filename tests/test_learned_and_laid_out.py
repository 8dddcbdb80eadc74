"""Ledgers, digests, layouts, learned rules and shifts against plain Python answers."""

import json
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes as cdc
from tidewater.operators import digests, layout
from tidewater.operators import rule_learning
from tidewater.operators.rule_learning import inclusions, keys_and_dependencies
from tidewater.operators.shifts import _costs, cheapest_cuts
from tidewater.plans import orders


def test_digests_lead_to_the_rows_that_changed(spark, sf_small):
    snapshots = spark.read.parquet(f"{sf_small}/customer_snapshots.parquet")
    days = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    columns = ["name", "email", "created_at"]
    old, new = (snapshots.where(F.col("snapshot_date") == d) for d in days[:2])
    ranges = digests.differing_ranges(*(digests.range_digests(t, "customer_id", columns) for t in (old, new))).checkpoint()
    few = [digests.rows_in_ranges(t, "customer_id", ranges) for t in (old, new)]
    events = cdc.snapshot_diff(few[0].unionByName(few[1])).collect()
    assert events and sorted(map(repr, events)) == sorted(map(repr, cdc.snapshot_diff(old.unionByName(new)).collect()))
    assert digests.differing_ranges(*[digests.range_digests(t, "customer_id", columns) for t in (old, old.union(old))]).count() == 0
    rows = spark.createDataFrame([(-1, None, "ab"), (1, "", "ab"), (17, "a", "b"), (33, "ab", "")], "id BIGINT, x STRING, y STRING")
    found = digests.range_digests(rows.withColumn("id", F.col("id") % 16), "id", ["x", "y"], widths=[1])
    assert found.select("digest").distinct().count() == 2 and found.where("range_start = -1").count() == 1


def test_filters_on_either_column_skip_most_files(spark, sf_small, tmp_path):
    rows = orders.typed(spark, sf_small)
    files = orders.cluster_order_files(spark, sf_small, str(tmp_path / "t")).collect()
    total = rows.count()
    assert len(files) == 64 and sum(f["rows"] for f in files) == total and max(f["rows"] for f in files) <= 2 * total / 64
    assert spark.read.parquet(str(tmp_path / "t")).exceptAll(rows).count() == 0
    customers, days = ({r[0] for r in rows.select(c).distinct().collect()} for c in ("customer_id", F.to_date("order_date")))
    read = [np.mean([sum(f["min_customer_id"] <= c <= f["max_customer_id"] for f in files) for c in customers]),
            np.mean([sum(f["min_order_date"].date() <= d <= f["max_order_date"].date() for f in files) for d in days])]
    assert max(read) <= 16
    few = layout.clustered(rows.limit(5), "customer_id", "order_date", 7)
    assert few.count() == 5 and layout.clustered(rows.limit(0), "customer_id", "order_date").count() == 0


def _rules(rows, names):
    """All minimal keys and dependencies, by looking at every pair of rows."""
    keys, found = [], []
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            values = [tuple(r[i] for i in s) for r in rows]
            if None not in sum(values, ()) and len(set(values)) == len(rows) and not any(set(k) <= set(s) for k in keys):
                keys.append(s)
            for y in set(range(len(names))) - set(s):
                pairs = {(v, r[y]) for v, r in zip(values, rows) if None not in v and r[y] is not None}
                if pairs and len(pairs) == len({v for v, _ in pairs}) and not any(set(k) <= set(s) and c == y for k, c in found):
                    found.append((s, y))
    return {tuple(names[i] for i in k) for k in keys}, {(tuple(names[i] for i in s), names[y]) for s, y in found}


def test_learned_rules_are_all_that_hold(spark):
    rng = random.Random(2)
    for case in range(4):
        rows = [(i if case else i // 2, rng.randrange(3), rng.choice([None, "a", "b"]), rng.randrange(12), None) for i in range(14)]
        rows = [(*r[:4], r[4], r[1] * 2.0) for r in rows]
        table = spark.createDataFrame(rows, "a BIGINT, b INT, c STRING, `d.x` BIGINT, e STRING, f DOUBLE")
        keys, dependencies = keys_and_dependencies(table)
        assert (set(keys), set(dependencies)) == _rules(rows, ["a", "b", "c", "d.x", "e", "f"])
    assert keys_and_dependencies(table.limit(0)) == ([], [])
    one = spark.createDataFrame([(1, "x", None), (2, "y", None)], "id BIGINT, s STRING, n BIGINT")
    two = spark.createDataFrame([(1, "1"), (2, "x"), (3, "y")], "ref BIGINT, t STRING")
    assert set(inclusions({"one": one, "two": two})) == {(("one", "id"), ("two", "ref")), (("one", "s"), ("two", "t"))}


def test_few_combinations_are_grouped_over_all_rows(spark, monkeypatch):
    whole, groups = set(), rule_learning._groups

    def noted(hashed, names, sets, part=1):
        whole.update(sets if part == 1 else [])
        return groups(hashed, names, sets, part)

    monkeypatch.setattr(rule_learning, "_groups", noted)
    # b determines c in all rows but one, which only a look at every row finds.
    c = F.when(F.col("id") == 77_777, -1).otherwise(F.col("id") % 1000)
    table = spark.range(150_000).select("id", (F.col("id") % 50_000).alias("b"), c.alias("c"), (F.xxhash64("id") % 200).alias("d"))
    keys, dependencies = keys_and_dependencies(table)
    assert ("id",) in keys and {(("id",), x) for x in "bcd"} <= set(dependencies) and (("b",), "c") not in dependencies
    assert {("id",), ("b",)} <= whole and not whole & {("c",), ("d",), ("c", "d"), ("b", "c")}


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = rng.integers(1, 30, 7)
        f = rng.binomial(n, np.repeat(rng.choice([0, 0.1, 0.5, 1], 2), [3, 4]))
        cost, splits = _costs(n, f), []
        for k in range(7):
            for cuts in combinations(range(1, 7), k):
                bounds = [0, *cuts, 7]
                splits.append((sum(cost[a, b] for a, b in zip(bounds[:-1], bounds[1:])) + 5 * k, k, list(cuts)))
        best = min(s[0] for s in splits)
        assert cheapest_cuts(n, f, 5) == min((s for s in splits if s[0] <= best + 1e-6), key=lambda s: s[1:])[2]
    assert cheapest_cuts(np.full(50, 9), np.zeros(50)) == [] == cheapest_cuts(np.full(50, 9), np.full(50, 9))
