"""Order-total regression: split, fit, score, evaluate, record and store.

The model is ordinary least squares of ``total_price`` on ``quantity`` with
an intercept. Everything runs distributed:

- the train/test split is exact and repeatable without a global sort: counts
  per range of the split hash locate the last test row, and one narrow pass
  compares every row with it;
- the closed-form line comes from one aggregate (population covariance and
  variance, which Spark merges stably across partitions);
- metrics are one aggregate over the scored rows;
- per-group lines and cross-validation folds are one grouping each, with the
  fold complements merged from per-fold moments.

The model is a Spark ML estimator (:class:`LeastSquaresLine`) whose model
saves and loads like any pipeline stage; MLlib's ``LinearRegression``
provides the iterative (L-BFGS) solver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from fractions import Fraction
from math import isnan

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.hashing import split_hash
from tidewater.operators.silver import numeric_projection

FEATURE = "quantity"
LABEL = "total_price"
EXPERIMENT = "orders-mvp"
RUN_NAME = "linreg_quantity_to_total_price"
MODEL_NAME = "orders_mvp_model"
MIN_TRAINING_ROWS = 10

# Hex digits of the split hash used as the bucket of the cut search
# (16**4 = 65536 buckets: the bucket table stays small at any scale).
_BUCKET_HEX = 4


class TrainingError(ValueError):
    """Raised when the input cannot be used to train the model."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail naming every required column the frame lacks (a schema check; no scan)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise TrainingError(f"missing required columns {missing}; present: {df.columns}")


def require_rows(df: DataFrame, minimum: int = MIN_TRAINING_ROWS) -> int:
    """Fail when fewer than ``minimum`` rows; reads at most ``minimum`` rows."""
    seen = df.limit(minimum).count()
    if seen < minimum:
        raise TrainingError(f"need at least {minimum} usable rows, found {seen}")
    return seen


def usable_orders(silver: DataFrame) -> DataFrame:
    """Silver rows whose quantity and total_price are both numbers: order_id text and the two DOUBLEs."""
    return numeric_projection(silver, FEATURE, LABEL, keep=["order_id"])


def split_train_test(usable: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     key: str = "order_id") -> DataFrame:
    """Add ``is_test``: the first ``ceil(test_fraction * n)`` rows ordered by
    ``(md5("<seed>:<key>"), key, quantity, total_price)`` are the test set.

    Exact and independent of partitioning. Small jobs find the last test row
    first; the returned frame is lazy and compares every row with it in one
    pass, without a shuffle or a join.
    """
    columns = [key, FEATURE, LABEL]
    rows = usable.select(*columns, split_hash(F.col(key), seed).alias("_h"))
    cut = _last_test_row(rows, key, Fraction(str(test_fraction)))
    if cut is None:
        return usable.select(*columns, F.lit(False).alias("is_test"))
    place = F.struct("_h", *columns)
    last = F.struct(F.lit(cut["_h"]).alias("_h"), *[F.lit(cut[c]).alias(c) for c in columns])
    if cut["taken"] == cut["copies"]:
        return rows.select(*columns, (place <= last).alias("is_test"))
    # Copies of one row lie on both sides of the cut. They can't be told apart,
    # so they are written anew: as many test rows as are due, then the others.
    copies = usable.sparkSession.range(cut["copies"]).select(
        *[F.lit(cut[c]).alias(c) for c in columns], (F.col("id") < cut["taken"]).alias("is_test"))
    return rows.where(place != last).select(*columns, (place < last).alias("is_test")).unionByName(copies)


def _last_test_row(rows: DataFrame, key: str, share: Fraction) -> dict | None:
    """The row at the cut, how many ``copies`` of it exist and how many are ``taken`` as test rows.

    Found by narrowing: the range of hashes that holds the cut, then the key,
    then the row. Each step counts groups before ordering them.
    """
    ranges = rows.groupBy(F.conv(F.substring("_h", 1, _BUCKET_HEX), 16, 10).cast("int").alias("_b")).agg(
        F.count(F.lit(1)).alias("copies")).collect()  # 16**_BUCKET_HEX at most
    need = -(-sum(r["copies"] for r in ranges) * share.numerator // share.denominator)
    if need <= 0:
        return None
    for r in sorted(ranges, key=lambda r: r["_b"]):
        if need <= r["copies"]:
            break
        need -= r["copies"]
    inside = rows.where(F.substring("_h", 1, _BUCKET_HEX) == f"{r['_b']:0{_BUCKET_HEX}x}")
    for level in (["_h", key], [FEATURE, LABEL]):
        running = F.sum("copies").over(Window.orderBy(*level).rowsBetween(Window.unboundedPreceding, 0))
        cut = (inside.groupBy(*level).agg(F.count(F.lit(1)).alias("copies")).withColumn("upto", running)
               .where(F.col("upto") >= need).orderBy("upto").first())
        need -= cut["upto"] - cut["copies"]
        if level[0] == "_h":
            name = {"_h": cut["_h"], key: cut[key]}
            inside = inside.where((F.col("_h") == cut["_h"]) & (F.col(key) == cut[key]))
    return {**name, **cut.asDict(), "taken": need}


def _line(slope_col: Column, intercept_col: Column, x: Column) -> Column:
    return slope_col * x + intercept_col


def moments(x: str = FEATURE, y: str = LABEL) -> list[Column]:
    """Aggregates of a least-squares fit: n, means, extremes and centred sums of squares and products."""
    n = F.count(F.lit(1))
    return [n.alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
            F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(y).alias("min_y"), F.max(y).alias("max_y"),
            _spread(x, F.var_pop(x) * n).alias("sxx"), (F.covar_pop(x, y) * n).alias("sxy"),
            _spread(y, F.var_pop(y) * n).alias("syy")]


def _spread(column: str, squares: Column) -> Column:
    """``squares``, but exactly 0 for a constant column, where merged partial sums leave a rounding residue."""
    return F.when(F.min(column) == F.max(column), F.lit(0.0)).otherwise(squares)


def line_from_moments() -> list[Column]:
    """Slope and intercept from :func:`moments`; a constant feature gives slope 0 and the mean."""
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    return [slope.alias("slope"), (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept")]


def fit_line(train: DataFrame, x: str = FEATURE, y: str = LABEL) -> DataFrame:
    """One row: train_rows, slope, intercept of the least-squares line (one aggregate)."""
    stats = train.agg(*moments(x, y))
    return stats.select(F.col("n").cast("bigint").alias("train_rows"), *line_from_moments())


def score(df: DataFrame, slope: float, intercept: float, x: str = FEATURE) -> DataFrame:
    """Add ``prediction = slope * x + intercept``, null without a line (NaN)."""
    slope, intercept = (F.lit(None if isnan(v) else v).cast("double") for v in (slope, intercept))
    return df.withColumn("prediction", _line(slope, intercept, F.col(x)))


def error_metrics(scored: DataFrame, y: str = LABEL, prediction: str = "prediction") -> list[Column]:
    """Aggregates: rows, mse, rmse, mae and r2 = 1 - SSE/SST around the mean of ``y``.

    With a constant label r2 is 1.0 when every prediction is exact, else 0.0.
    """
    resid = F.col(y) - F.col(prediction)
    n = F.count(F.lit(1))
    sse = F.sum(resid * resid)
    sst = _spread(y, F.var_pop(y) * n)
    r2 = (F.when(sst > 0, 1 - sse / sst)
          .when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    mse = F.avg(resid * resid)
    return [n.alias("rows"), mse.alias("mse"), F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(resid)).alias("mae"), r2.alias("r2")]


def evaluate(scored_test: DataFrame) -> DataFrame:
    """One row: test_rows, mse, rmse, mae, r2."""
    return scored_test.agg(*error_metrics(scored_test)).withColumnRenamed("rows", "test_rows")


def line_values(line: DataFrame) -> tuple[float, float]:
    """(slope, intercept) of a one-row line frame, as plain numbers; NaN if it was fitted to no rows."""
    row = line.first()
    return tuple(float("nan") if row[c] is None else float(row[c]) for c in ("slope", "intercept"))


# ---- the model: a Spark ML estimator, stored, registered and reloaded ------------------------

class _LineParams(HasInputCol, HasLabelCol, HasPredictionCol):
    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol=FEATURE, labelCol=LABEL, predictionCol="prediction")


class LeastSquaresLineModel(Model, _LineParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted line: ``prediction = slope * input + intercept``. Saved and loaded as any ML stage."""

    slope = Param(Params._dummy(), "slope", "slope of the line", typeConverter=TypeConverters.toFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept of the line", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str = FEATURE, labelCol: str = LABEL, predictionCol: str = "prediction",
                 slope: float = 0.0, intercept: float = 0.0) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.getOrDefault(self.slope), self.getOrDefault(self.intercept),
                     self.getInputCol()).withColumnRenamed("prediction", self.getPredictionCol())


class LeastSquaresLine(Estimator, _LineParams, DefaultParamsReadable, DefaultParamsWritable):
    """Ordinary least squares with intercept of one label on one input, fitted by one aggregate."""

    @keyword_only
    def __init__(self, *, inputCol: str = FEATURE, labelCol: str = LABEL, predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LeastSquaresLineModel:
        slope, intercept = line_values(fit_line(dataset, self.getInputCol(), self.getLabelCol()))
        return LeastSquaresLineModel(inputCol=self.getInputCol(), labelCol=self.getLabelCol(),
                                     predictionCol=self.getPredictionCol(), slope=slope, intercept=intercept)


def fit_pipeline(train: DataFrame, x: str = FEATURE, y: str = LABEL) -> PipelineModel:
    """The order-total model as a one-stage pipeline model (closed-form least squares)."""
    return Pipeline(stages=[LeastSquaresLine(inputCol=x, labelCol=y)]).fit(train)


def pipeline_line(model: PipelineModel) -> tuple[float, float]:
    """(slope, intercept) of a fitted order-total pipeline model."""
    line = model.stages[-1]
    return float(line.getOrDefault(line.slope)), float(line.getOrDefault(line.intercept))


def fit_iterative(train: DataFrame, x: str = FEATURE, y: str = LABEL, max_iter: int = 100,
                  tol: float = 1e-9) -> tuple[float, float, int]:
    """Least squares by MLlib's L-BFGS solver: (slope, intercept, iterations).

    Iterates until the relative change of the loss is below ``tol`` or
    ``max_iter`` iterations.
    """
    assembler = VectorAssembler(inputCols=[x], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=y, solver="l-bfgs", regParam=0.0,
                          elasticNetParam=0.0, maxIter=max_iter, tol=tol)
    model = lr.fit(assembler.transform(train))
    return float(model.coefficients[0]), float(model.intercept), int(model.summary.totalIterations)


def store_model(model: PipelineModel, path: str) -> str:
    """Save the pipeline model under ``path`` (replacing it) and return the path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a stored pipeline model for batch scoring."""
    return PipelineModel.load(path)


REGISTRY_SCHEMA = "name STRING, version BIGINT, model_path STRING, run_id STRING, registered_at TIMESTAMP"


def register_model(spark: SparkSession, registry_path: str, name: str, model_path: str,
                   run_id: str) -> int | None:
    """Record ``model_path`` as the next version of ``name`` (see :func:`register_models`)."""
    return register_models(spark, registry_path, name, [(model_path, run_id)])


def register_models(spark: SparkSession, registry_path: str, name: str, models: Sequence[tuple[str, str]]) -> int | None:
    """Record stored models (path, run id) as the next versions of ``name`` in a registry table.

    Returns the last version, or None when registration fails for any reason,
    in which case the stored models remain usable by their paths.
    """
    try:
        try:
            latest = (spark.read.parquet(registry_path).where(F.col("name") == name)
                      .agg(F.max("version")).first()[0] or 0)
        except Exception:
            latest = 0
        version = int(latest) + len(models)
        rows = spark.createDataFrame([(name, int(latest) + i, *model) for i, model in enumerate(models, start=1)],
                                     "name STRING, version BIGINT, model_path STRING, run_id STRING")
        rows.coalesce(1).withColumn("registered_at", F.current_timestamp()).write.mode("append").parquet(registry_path)
        return version
    except Exception:
        return None


RUN_SCHEMA = ("run_id STRING, experiment STRING, run_name STRING, params MAP<STRING,STRING>, "
              "metrics MAP<STRING,DOUBLE>, rows_used BIGINT, model_name STRING")


def run_record(metrics: DataFrame, rows_used: int, model_name: str | None, run_id: str | None = None,
               experiment: str = EXPERIMENT, run_name: str = RUN_NAME,
               params: dict[str, str] | None = None) -> DataFrame:
    """One run row built from a one-row metrics frame (rmse, mae, r2)."""
    params = params or {"model_type": "LinearRegression", "feature": FEATURE, "target": LABEL}
    param_map = F.create_map(*[F.lit(v) for kv in params.items() for v in kv])
    metric_map = F.create_map(F.lit("rmse"), F.col("rmse"), F.lit("mae"), F.col("mae"),
                              F.lit("r2"), F.col("r2"))
    return metrics.select(
        F.lit(run_id or uuid.uuid4().hex).alias("run_id"), F.lit(experiment).alias("experiment"),
        F.lit(run_name).alias("run_name"), param_map.alias("params"),
        metric_map.cast("map<string,double>").alias("metrics"),
        F.lit(rows_used).cast("bigint").alias("rows_used"),
        F.lit(model_name).cast("string").alias("model_name"))


def append_run(record: DataFrame, runs_path: str) -> None:
    """Append a run row to the runs table."""
    record.write.mode("append").parquet(runs_path)


# ---- Lines per group and cross-validation -----------------------------------------------

def lines_by_group(df: DataFrame, group: str, min_rows: int = 10, x: str = FEATURE,
                   y: str = LABEL) -> DataFrame:
    """Per group with at least ``min_rows`` rows: rows, slope, intercept and in-sample r2.

    One grouping. For the least-squares line with intercept, in-sample
    SSE = syy - sxy**2 / sxx, so r2 needs no second pass.
    """
    return lines_from_moments(df.groupBy(group).agg(*moments(x, y)), group, min_rows)


def merge_moments(parts: DataFrame, group: str) -> DataFrame:
    """Merge per-part moments (n, mean_x, mean_y, sxx, sxy, syy) into per-group moments.

    Uses the parallel form: centred sums add up once each part's mean offset
    from the group mean is accounted for, so no precision is lost to large
    raw sums. The window spans one group's parts (one row per part).
    """
    w = Window.partitionBy(group)
    n_total = F.sum("n").over(w)
    with_means = parts.withColumn("_gx", F.sum(F.col("n") * F.col("mean_x")).over(w) / n_total) \
        .withColumn("_gy", F.sum(F.col("n") * F.col("mean_y")).over(w) / n_total)
    dx, dy = F.col("mean_x") - F.col("_gx"), F.col("mean_y") - F.col("_gy")
    return with_means.groupBy(group).agg(
        F.sum("n").alias("n"), F.first("_gx").alias("mean_x"), F.first("_gy").alias("mean_y"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
        F.when(F.min("min_x") == F.max("max_x"), 0.0).otherwise(
            F.sum(F.col("sxx") + F.col("n") * dx * dx)).alias("sxx"),
        F.sum(F.col("sxy") + F.col("n") * dx * dy).alias("sxy"),
        F.when(F.min("min_y") == F.max("max_y"), 0.0).otherwise(
            F.sum(F.col("syy") + F.col("n") * dy * dy)).alias("syy"))


def lines_from_moments(stats: DataFrame, group: str, min_rows: int = 10) -> DataFrame:
    """Rows, slope, intercept and in-sample r2 per group from its moments (groups under ``min_rows`` dropped)."""
    stats = stats.where(F.col("n") >= min_rows)
    sse = F.when(F.col("sxx") > 0, F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")).otherwise(
        F.col("syy"))
    sse = F.greatest(sse, F.lit(0.0))
    r2 = (F.when(F.col("syy") > 0, 1 - sse / F.col("syy"))
          .when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return stats.select(group, F.col("n").cast("bigint").alias("rows"), *line_from_moments(), r2.alias("r2"))


def merged(a: dict, b: dict) -> dict:
    """Merge least-squares moments of two disjoint row sets."""
    if a["n"] == 0:
        return dict(b)
    if b["n"] == 0:
        return dict(a)
    n = a["n"] + b["n"]
    dx, dy = b["mean_x"] - a["mean_x"], b["mean_y"] - a["mean_y"]
    w = a["n"] * b["n"] / n
    ends = {"min_x": min(a["min_x"], b["min_x"]), "max_x": max(a["max_x"], b["max_x"])}
    return {**ends, "n": n, "mean_x": a["mean_x"] + dx * b["n"] / n, "mean_y": a["mean_y"] + dy * b["n"] / n,
            "sxx": a["sxx"] + b["sxx"] + dx * dx * w if ends["min_x"] < ends["max_x"] else 0.0, "sxy": a["sxy"] + b["sxy"] + dx * dy * w,
            "syy": a["syy"] + b["syy"] + dy * dy * w}


def line_of(m: dict) -> tuple[float, float]:
    """(slope, intercept) of the least-squares line of rows with moments ``m``; a constant feature gives slope 0."""
    slope = m["sxy"] / m["sxx"] if m["sxx"] > 0 else 0.0
    return slope, m["mean_y"] - slope * m["mean_x"]


def line_error(m: dict, line: tuple[float, float]) -> float:
    """Root mean squared error of a line on rows with moments ``m``."""
    slope, intercept = line
    spread = (m["syy"] - 2 * slope * m["sxy"] + slope * slope * m["sxx"]) / m["n"]
    return max(0.0, spread + (m["mean_y"] - slope * m["mean_x"] - intercept) ** 2) ** 0.5


def cross_validate(spark: SparkSession, rows: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Per fold: fit on the other folds, evaluate on this one.

    Pass 1 groups by fold for per-fold moments (one row per fold); the line
    of each fold's complement is merged from them on the driver. Pass 2
    scores every row with its fold's line (a join with the k-row line table,
    broadcast by its proven size) and groups the errors by fold.
    """
    per_fold = {r[fold_col]: r.asDict() for r in rows.groupBy(fold_col).agg(*moments()).collect()}
    lines = []
    for fold in sorted(per_fold):
        train = {"n": 0}
        for other, m in per_fold.items():
            if other != fold:
                train = merged(train, {k: (m[k] or 0.0) for k in (
                    "n", "mean_x", "mean_y", "min_x", "max_x", "sxx", "sxy", "syy")})
        if train["n"] == 0:
            continue
        lines.append((int(fold), int(train["n"]), *line_of(train)))
    line_df = spark.createDataFrame(lines, f"{fold_col} INT, train_rows BIGINT, slope DOUBLE, intercept DOUBLE")
    scored = rows.join(F.broadcast(line_df), on=fold_col).withColumn(
        "prediction", F.col("slope") * F.col(FEATURE) + F.col("intercept"))
    metrics = scored.groupBy(fold_col, "train_rows", "slope", "intercept").agg(*error_metrics(scored))
    return metrics.select(fold_col, "train_rows", F.col("rows").alias("test_rows"), "slope", "intercept",
                          "rmse", "mae", "r2")
