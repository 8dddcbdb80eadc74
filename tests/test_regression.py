"""The order-total model: exact split, closed-form and iterative fits, metrics, storage and folds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions.hashing import fold_of, split_hash
from tidewater.operators import regression


def _rows(spark, points):
    return spark.createDataFrame([(str(i), float(x), float(y)) for i, (x, y) in enumerate(points)],
                                 "order_id STRING, quantity DOUBLE, total_price DOUBLE")


def _brute_split(spark, df):
    keyed = df.withColumn("_h", split_hash(F.col("order_id"))).collect()
    keyed.sort(key=lambda r: (r["_h"], r["order_id"], r["quantity"], r["total_price"]))
    cut = math.ceil(0.2 * len(keyed))
    return sorted([(r["order_id"], r["quantity"], r["total_price"], i < cut) for i, r in enumerate(keyed)])



def test_perfect_line(spark):
    df = _rows(spark, [(x, 3 * x + 7) for x in range(1, 21)])
    split = regression.split_train_test(df)
    assert split.where("is_test").count() == 4
    line = regression.fit_line(split.where("NOT is_test")).first()
    assert line["slope"] == pytest.approx(3) and line["intercept"] == pytest.approx(7)
    m = regression.evaluate(regression.score(split.where("is_test"), line["slope"], line["intercept"])).first()
    assert m["rmse"] == pytest.approx(0, abs=1e-9) and m["r2"] == pytest.approx(1)


def test_split_matches_brute_force_with_repeats(spark):
    rng = np.random.default_rng(7)
    # Made-up orders with repeated ids and repeated whole rows.
    points = [(str(int(rng.integers(0, 40))), float(rng.integers(1, 4)), float(rng.integers(1, 3))) for _ in range(300)]
    df = spark.createDataFrame(points, "order_id STRING, quantity DOUBLE, total_price DOUBLE")
    expected = _brute_split(spark, df)
    for parts in (1, 7):
        got = sorted(tuple(r) for r in regression.split_train_test(df.repartition(parts)).collect())
        assert got == expected


def test_split_straddling_copies(spark):
    # Made-up input: one row repeated many times, so the cut falls inside its copies.
    df = spark.createDataFrame([("5", 1.0, 2.0)] * 23, "order_id STRING, quantity DOUBLE, total_price DOUBLE")
    split = regression.split_train_test(df)
    assert split.count() == 23 and split.where("is_test").count() == 5


def test_constant_feature_and_label(spark):
    line = regression.fit_line(_rows(spark, [(1, 1), (1, 3)])).first()
    assert (line["slope"], line["intercept"]) == (0.0, 2.0)
    exact = regression.evaluate(regression.score(_rows(spark, [(1, 5), (2, 5)]), 0.0, 5.0)).first()
    assert exact["r2"] == 1.0
    off = regression.evaluate(regression.score(_rows(spark, [(1, 5), (2, 5)]), 0.0, 4.0)).first()
    assert off["r2"] == 0.0


def test_min_rows_and_required_columns(spark):
    with pytest.raises(regression.TrainingError):
        regression.require_rows(_rows(spark, [(x, x) for x in range(9)]))
    assert regression.require_rows(_rows(spark, [(x, x) for x in range(10)])) == 10
    with pytest.raises(regression.TrainingError, match="quantity"):
        regression.require_columns(spark.createDataFrame([(1.0,)], "total_price DOUBLE"), ["quantity", "total_price"])


def test_pipeline_and_iterative_match_closed_form(spark, tmp_path):
    rng = np.random.default_rng(3)
    xs = rng.integers(1, 6, 500).astype(float)
    df = _rows(spark, list(zip(xs, 200 * xs + rng.normal(0, 50, 500))))
    line = regression.fit_line(df).first()
    model = regression.fit_pipeline(df)
    slope, intercept = regression.pipeline_line(model)
    assert slope == pytest.approx(line["slope"], rel=1e-9) and intercept == pytest.approx(line["intercept"], rel=1e-9)
    s2, i2, iterations = regression.fit_iterative(df)
    assert s2 == pytest.approx(line["slope"], rel=1e-4) and i2 == pytest.approx(line["intercept"], rel=1e-4)
    assert 1 <= iterations <= 100
    path = regression.store_model(model, str(tmp_path / "model"))
    again = regression.load_model(path).transform(df).select("prediction").collect()
    assert [r[0] for r in again] == [r[0] for r in model.transform(df).select("prediction").collect()]


def test_registry_versions(spark, tmp_path):
    reg = str(tmp_path / "registry")
    assert regression.register_model(spark, reg, "m", "/x/1", "r1") == 1
    assert regression.register_model(spark, reg, "m", "/x/2", "r2") == 2


def test_cross_validation_matches_numpy(spark):
    rng = np.random.default_rng(11)
    xs = rng.integers(1, 6, 400).astype(float)
    df = _rows(spark, list(zip(xs, 50 * xs + rng.normal(0, 30, 400)))).withColumn("fold", fold_of(F.col("order_id")))
    local = [(r["fold"], r["quantity"], r["total_price"]) for r in df.collect()]
    got = {r["fold"]: r for r in regression.cross_validate(spark, df).collect()}
    for fold in range(5):
        train = np.array([(x, y) for f, x, y in local if f != fold])
        test = np.array([(x, y) for f, x, y in local if f == fold])
        slope, intercept = np.polyfit(train[:, 0], train[:, 1], 1)
        resid = test[:, 1] - (slope * test[:, 0] + intercept)
        row = got[fold]
        assert row["train_rows"] == len(train) and row["test_rows"] == len(test)
        assert row["slope"] == pytest.approx(slope, rel=1e-9)
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-9)
        sst = np.sum((test[:, 1] - test[:, 1].mean()) ** 2)
        assert row["r2"] == pytest.approx(1 - np.sum(resid ** 2) / sst, rel=1e-9)


def test_lines_by_group_matches_numpy(spark):
    rng = np.random.default_rng(5)
    # Made-up groups; group "c" has fewer than 10 rows and is left out.
    data = [("a", float(x), float(10 * x + rng.normal())) for x in rng.integers(1, 6, 50)]
    data += [("b", 2.0, float(y)) for y in rng.normal(size=20).tolist()] + [("c", 1.0, 1.0)] * 5
    df = spark.createDataFrame(data, "g STRING, quantity DOUBLE, total_price DOUBLE")
    got = {r["g"]: r for r in regression.lines_by_group(df, "g").collect()}
    assert set(got) == {"a", "b"}
    a = np.array([(x, y) for g, x, y in data if g == "a"])
    slope, intercept = np.polyfit(a[:, 0], a[:, 1], 1)
    r2 = 1 - np.sum((a[:, 1] - slope * a[:, 0] - intercept) ** 2) / np.sum((a[:, 1] - a[:, 1].mean()) ** 2)
    assert got["a"]["slope"] == pytest.approx(slope) and got["a"]["r2"] == pytest.approx(r2)
    assert got["b"]["slope"] == 0.0 and got["b"]["r2"] == pytest.approx(0.0, abs=1e-9)


def test_merged_part_moments_equal_direct_moments(spark):
    rng = np.random.default_rng(8)
    # Made-up rows: groups split into parts of very different sizes and means.
    data = [(f"g{int(g)}", int(p), float(x), float(1000 * p + 3 * x + rng.normal()))
            for g, p, x in zip(rng.integers(0, 3, 600), rng.integers(0, 12, 600), rng.integers(1, 6, 600))]
    df = spark.createDataFrame(data, "g STRING, p INT, quantity DOUBLE, total_price DOUBLE")
    direct = {r["g"]: r for r in regression.lines_by_group(df, "g", 1).collect()}
    parts = df.groupBy("g", "p").agg(*regression.moments())
    merged = {r["g"]: r for r in regression.lines_from_moments(regression.merge_moments(parts, "g"), "g", 1).collect()}
    assert set(direct) == set(merged)
    for g in direct:
        for col in ("rows", "slope", "intercept", "r2"):
            assert merged[g][col] == pytest.approx(direct[g][col], rel=1e-9)


def test_constants_spread_over_partitions(spark):
    rows = spark.range(1000).repartition(13).select(
        F.lit(0.7).alias("quantity"), (F.col("id") * 0.1).alias("total_price"), (F.col("id") % 3).alias("part"))
    assert regression.fit_line(rows).first()["slope"] == 0.0
    parts = rows.groupBy("part").agg(*regression.moments()).withColumn("category", F.lit("Toys"))
    line = regression.lines_from_moments(regression.merge_moments(parts, "category"), "category").first()
    assert line["slope"] == 0.0
    flat = rows.select(F.lit(5.1).alias("total_price"), (F.col("quantity") + 1).alias("prediction"))
    assert flat.agg(*regression.error_metrics(flat)).first()["r2"] == 0.0
