"""Jobs over the order export: silver cleaning, quality, reports and the order-total model.

Each job is a function of ``(spark, data_dir)`` where ``data_dir`` holds the
shop's stored tables (``bronze_orders``, ``shop_customers``,
``shop_products``, ``quality_rules``). Jobs that write tables take optional
output paths; by default they write under the session's shared folder
(``spark.checkpoint.dir``). Every job returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import fold_of
from tidewater.operators import orders as reports
from tidewater.operators import layout, quality, reach, regression
from tidewater.operators.silver import (
    coerce_numbers,
    dedupe_orders,
    drop_incomplete_rows,
    numeric_projection,
    orders_by_customer,
    orders_of_customer,
    preview,
    quarantine_rows,
    typed_orders,
    valid_typed_orders,
)
from tidewater.schemas import ORDER_COLUMNS
from tidewater.session import join_path, work_path
from tidewater.sources import lake
from tidewater.sources.tables import read_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders as exported: six text columns."""
    return read_table(spark, data_dir, "bronze_orders")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders without any row that misses a field."""
    return drop_incomplete_rows(bronze(spark, data_dir))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders whose six fields all convert to their types."""
    return valid_typed_orders(bronze(spark, data_dir))


# ---- silver ---------------------------------------------------------------------------

def bronze_to_silver_orders(spark: SparkSession, data_dir: str, silver_path: str | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Clean bronze orders into the silver lake table (replaced on each run) and read it back."""
    path = silver_path or work_path(spark, "silver_orders")
    lake.write_table(silver(spark, data_dir), path, fmt)
    return lake.read_table(spark, path, fmt)


def coerce_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders with quantity and total_price converted to DOUBLE in place (bad text is null)."""
    return coerce_numbers(silver(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two model columns of silver orders as DOUBLE, rows missing either dropped."""
    return numeric_projection(silver(spark, data_dir))


def filter_silver_orders(spark: SparkSession, data_dir: str, customer: str = "1",
                         start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """One customer's silver orders with order_date in ``[start, end)``."""
    return orders_of_customer(silver(spark, data_dir), customer, start, end)


def silver_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order lines, distinct orders, total quantity and revenue."""
    return orders_by_customer(silver(spark, data_dir))


def preview_silver_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` silver rows ordered by the six text columns."""
    return preview(silver(spark, data_dir), n, ORDER_COLUMNS)


def dedupe_silver_orders(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per order id with its copy count; ids carrying conflicting rows go to quarantine."""
    kept, conflicting = dedupe_orders(silver(spark, data_dir))
    lake.write_table(conflicting, quarantine_path or work_path(spark, "silver_orders_conflicts"))
    return kept


def typed_silver_with_quarantine(spark: SparkSession, data_dir: str, typed_path: str | None = None,
                                 quarantine_path: str | None = None) -> DataFrame:
    """Type every bronze row; write the typed table and the quarantine, return all rows with ``error``."""
    raw = bronze(spark, data_dir)
    with_text = typed_orders(raw, keep_text=True)
    lake.write_table(with_text.where(F.col("error").isNull()).select(*ORDER_COLUMNS),
                     typed_path or work_path(spark, "typed_orders"))
    lake.write_table(quarantine_rows(with_text), quarantine_path or work_path(spark, "orders_quarantine"))
    return typed_orders(raw)


def lake_file_inventory(spark: SparkSession, data_dir: str, silver_path: str | None = None) -> DataFrame:
    """Write silver as a Parquet table and list its data files with size and row count."""
    path = silver_path or work_path(spark, "silver_orders")
    lake.write_table(silver(spark, data_dir), path)
    return lake.file_inventory(spark, path)


# ---- quality --------------------------------------------------------------------------

def _rules(spark: SparkSession, data_dir: str, suite: str | None = None) -> list[quality.Rule]:
    rules = read_table(spark, data_dir, "quality_rules")
    if suite is not None:
        rules = rules.where(F.col("suite_name") == suite)
    return quality.rules_from_table(rules)


def rule_targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables rules may name."""
    return {"silver_orders": silver(spark, data_dir), "bronze_orders": bronze(spark, data_dir),
            "shop_customers": read_table(spark, data_dir, "shop_customers"),
            "shop_products": read_table(spark, data_dir, "shop_products")}


def suite_results(spark: SparkSession, data_dir: str, suite: str = "default") -> DataFrame:
    """Every rule of a stored suite over the whole silver table, one row per rule."""
    results = quality.evaluate_rules(spark, _rules(spark, data_dir, suite),
                                     {"silver_orders": silver(spark, data_dir)})
    return results.select("rule_order", "rule", "column", "success", "observed", "unexpected_count")


def validate_silver_orders(spark: SparkSession, data_dir: str, suite: str = "default") -> DataFrame:
    """Every rule of the default suite over the whole silver table, one row per rule; prints whether all succeed."""
    results = suite_results(spark, data_dir, suite)
    rows = results.collect()  # one per rule
    print(f"suite {suite}: {'passed' if all(r['success'] for r in rows) else 'failed'}")
    return spark.createDataFrame(rows, results.schema)


# The default suite of the silver order checks, as an expectation-suite document.
DEFAULT_SUITE_JSON = """{"expectation_suite_name": "default", "expectations": [
  {"expectation_type": "expect_table_row_count_to_be_between", "kwargs": {"min_value": 1}},
  {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "order_id"}},
  {"expectation_type": "expect_column_values_to_be_unique", "kwargs": {"column": "order_id"}}]}"""


def validate_suite_json(spark: SparkSession, data_dir: str, suite_json: str = DEFAULT_SUITE_JSON) -> DataFrame:
    """An expectation suite given as a JSON document, evaluated over the whole silver table."""
    rules = quality.rules_from_suite_json(suite_json, "silver_orders")
    results = quality.evaluate_rules(spark, rules, {"silver_orders": silver(spark, data_dir)})
    return results.select("rule_order", "rule", "column", "success", "observed", "unexpected_count")


def validate_first_file_sample(spark: SparkSession, data_dir: str, silver_path: str | None = None,
                               suite: str = "default") -> DataFrame:
    """The default suite over only the first Parquet file of silver, as a quick sample check."""
    path = silver_path or work_path(spark, "silver_orders")
    lake.write_table(silver(spark, data_dir), path)
    sample = lake.sample_files(spark, path, max_files=1)
    results = quality.evaluate_rules(spark, _rules(spark, data_dir, suite), {"silver_orders": sample})
    return results.select("rule_order", "rule", "column", "success", "observed", "unexpected_count")


def validate_all_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suite of the rules table against its target table, one row per rule."""
    results = quality.evaluate_rules(spark, _rules(spark, data_dir), rule_targets(spark, data_dir))
    return results.select("rule_id", "suite_name", "rule_order", "success", "observed",
                          "unexpected_count", "error")


def gate_silver_orders(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Fail-fast gate over silver: not empty, key not null, key unique (first failure reported)."""
    return quality.gate(silver(spark, data_dir), key)


# ---- the order-total model --------------------------------------------------------------

def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.split_train_test(regression.usable_orders(silver(spark, data_dir)))


def split_training_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable silver orders with a seeded, exact 80/20 ``is_test`` flag."""
    return _split(spark, data_dir)


def fit_order_total_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of total_price on quantity over the training rows."""
    return regression.fit_line(_split(spark, data_dir).where(~F.col("is_test")))


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float, float]:
    split = _split(spark, data_dir)
    slope, intercept = regression.line_values(regression.fit_line(split.where(~F.col("is_test"))))
    return split, slope, intercept


def score_orders_with_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable order scored with the fitted line."""
    split, slope, intercept = _fitted(spark, data_dir)
    return regression.score(split, slope, intercept).select(
        "order_id", "quantity", "total_price", "prediction", "is_test")


def evaluate_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set rmse, mae and r2 of the fitted line."""
    split, slope, intercept = _fitted(spark, data_dir)
    return regression.evaluate(regression.score(split.where(F.col("is_test")), slope, intercept))


def fit_order_total_iterative(spark: SparkSession, data_dir: str, max_iter: int = 100,
                              tol: float = 1e-9) -> DataFrame:
    """The order-total line by an iterative solver (L-BFGS) run to convergence."""
    train = _split(spark, data_dir).where(~F.col("is_test")).cache()
    try:
        rows = train.count()
        slope, intercept, iterations = regression.fit_iterative(train, max_iter=max_iter, tol=tol) if rows else (None, None, 0)
    finally:
        train.unpersist()
    return spark.createDataFrame([(rows, slope, intercept, iterations)],
                                 "train_rows BIGINT, slope DOUBLE, intercept DOUBLE, iterations INT")


def order_model_by_category(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """One least-squares line per product category with in-sample r2."""
    products = read_table(spark, data_dir, "shop_products").select("product_id", "category")
    # Moments per product first: the join then carries one row per product, not per order line.
    per_product = typed(spark, data_dir).groupBy("product_id").agg(*regression.moments())
    parts = per_product.join(products, on="product_id", how="inner").where(F.col("category").isNotNull())
    return regression.lines_from_moments(regression.merge_moments(parts, "category"), "category", min_rows)


def cross_validate_order_model(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of the order-total line, folds from the split hash."""
    rows = regression.usable_orders(silver(spark, data_dir)).withColumn(
        "fold", fold_of(F.col("order_id"), folds))
    return regression.cross_validate(spark, rows)


def _workspace(spark: SparkSession, workspace: str | None) -> str:
    return workspace or work_path(spark, "orders_model")


def train_model(spark: SparkSession, data_dir: str, workspace: str | None = None) -> dict:
    """One training run on the silver orders of ``data_dir`` (see :func:`train_on`)."""
    return train_on(spark, silver(spark, data_dir), workspace)


def train_on(spark: SparkSession, clean: DataFrame, workspace: str | None = None) -> dict:
    """Check, clean, split, fit, evaluate, store, register and record one training run on silver orders.

    ``workspace`` holds ``models/``, ``registry/`` and ``runs/``. Returns the
    run's figures and paths.
    """
    base = _workspace(spark, workspace)
    regression.require_columns(clean, [regression.FEATURE, regression.LABEL])
    usable = regression.usable_orders(clean)
    regression.require_rows(usable)
    split = regression.split_train_test(usable).cache()
    try:
        counts = split.groupBy("is_test").count().collect()
        n_test = sum(r["count"] for r in counts if r["is_test"])
        n_train = sum(r["count"] for r in counts if not r["is_test"])
        model = regression.fit_pipeline(split.where(~F.col("is_test")))
        metrics = regression.evaluate(model.transform(split.where(F.col("is_test"))))
        slope, intercept = regression.pipeline_line(model)
        run_id = uuid.uuid4().hex
        model_path = regression.store_model(model, join_path(base, "models", run_id))
        version = regression.register_model(spark, join_path(base, "registry"), regression.MODEL_NAME,
                                            model_path, run_id)
        record = regression.run_record(metrics, n_train + n_test,
                                       regression.MODEL_NAME if version is not None else None, run_id)
        regression.append_run(record, join_path(base, "runs"))
        m = metrics.first()
    finally:
        split.unpersist()
    return {"run_id": run_id, "rows_used": n_train + n_test, "train_rows": n_train, "test_rows": n_test,
            "slope": slope, "intercept": intercept, "rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"],
            "model_path": model_path, "model_version": version, "runs_path": join_path(base, "runs")}


def train_order_total_model(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Train, evaluate, store and record the order-total model; one row of its figures."""
    run = train_model(spark, data_dir, workspace)
    return spark.createDataFrame(
        [(run["rows_used"], run["train_rows"], run["test_rows"], run["slope"], run["intercept"],
          run["rmse"], run["mae"], run["r2"])],
        "rows_used BIGINT, train_rows BIGINT, test_rows BIGINT, slope DOUBLE, intercept DOUBLE, "
        "rmse DOUBLE, mae DOUBLE, r2 DOUBLE")


def log_training_run(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Run one training and return its row of the runs table."""
    run = train_model(spark, data_dir, workspace)
    return spark.read.parquet(run["runs_path"]).where(F.col("run_id") == run["run_id"])


def store_and_reload_model(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Fit, store, register, reload the model and score every usable order with the reloaded one."""
    base = _workspace(spark, workspace)
    split = _split(spark, data_dir)
    model = regression.fit_pipeline(split.where(~F.col("is_test")))
    path = regression.store_model(model, join_path(base, "models", "latest"))
    regression.register_model(spark, join_path(base, "registry"), regression.MODEL_NAME, path, "latest")
    reloaded = regression.load_model(path)
    return reloaded.transform(split).select("order_id", "quantity", "total_price", "prediction", "is_test")


# ---- reports over typed orders -----------------------------------------------------------

def daily_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day and category: order lines, quantity and revenue."""
    return reports.daily_revenue_by_category(typed(spark, data_dir), read_table(spark, data_dir, "shop_products"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines, revenue, first and last order; customers without orders included."""
    return reports.customer_order_summary(typed(spark, data_dir), read_table(spark, data_dir, "shop_customers"))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten products with the highest order revenue."""
    return reports.top_products_by_revenue(typed(spark, data_dir), read_table(spark, data_dir, "shop_products"), k)


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: lines and an approximate count of distinct customers."""
    return reports.approx_distinct_customers_per_day(typed(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approximate median and 90th percentile of order totals."""
    return reports.approx_total_quantiles(typed(spark, data_dir), read_table(spark, data_dir, "shop_products"))


def customer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several customers once case and surrounding spaces are ignored."""
    return reports.email_duplicates(read_table(spark, data_dir, "shop_customers"))


def order_reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders pointing to a customer or product that does not exist."""
    return reports.dangling_references(typed(spark, data_dir), read_table(spark, data_dir, "shop_customers"),
                                       read_table(spark, data_dir, "shop_products"))


# ---- layout and reach ---------------------------------------------------------------------------

def cluster_order_files(spark: SparkSession, data_dir: str, path: str | None = None, files: int = 64) -> DataFrame:
    """Typed orders in files that hold small ranges of customers and of order dates; one row per file."""
    path = path or work_path(spark, "clustered_orders")
    lake.write_table(layout.clustered(typed(spark, data_dir), "customer_id", "order_date", files), path)
    return layout.file_ranges(lake.read_table(spark, path), ["customer_id", "order_date"])


def customer_reach_and_retention(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct customers per span of months, and those who ordered in its first and last month, from daily sketches."""
    path = path or work_path(spark, "customer_sketches")
    lake.write_table(reach.daily_sketches(typed(spark, data_dir)), path)
    return reach.reach_and_retention(lake.read_table(spark, path))
