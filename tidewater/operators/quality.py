"""Declarative data-quality rules evaluated over whole tables.

A rule has a type, an optional column and inclusive bounds. Three types are
supported: table row count between bounds, column values not null, and
column values unique. Rules come from a rules table (or a suite in JSON form)
and are evaluated over the whole current table, never a sample.

Cost per target table: one grouping on the first uniqueness column yields
the row count, every null count and that column's repeats in a single scan
and shuffle; each further uniqueness column costs one more grouping. The
groupings pre-combine counts on the map side, so a value held by a third of
all rows costs no more than any other value.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_COUNT = "expect_table_row_count_to_be_between"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
SUPPORTED = (ROW_COUNT, NOT_NULL, UNIQUE)

RESULT_SCHEMA = ("rule_id BIGINT, suite_name STRING, rule_order INT, rule STRING, column STRING, "
                 "success BOOLEAN, observed BIGINT, unexpected_count BIGINT, error STRING")


@dataclass(frozen=True)
class Rule:
    """One declarative check: its type, optional column, inclusive bounds and target table."""

    rule_id: int
    suite_name: str
    rule_order: int
    expectation_type: str
    column: str | None
    min_value: int | None
    max_value: int | None
    target_table: str


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read a rules table (a small configuration table) into rule objects."""
    rows = rules.select("rule_id", "suite_name", "rule_order", "expectation_type",
                        "kwargs.column", "kwargs.min_value", "kwargs.max_value",
                        "target_table").collect()
    return sorted((Rule(*r) for r in rows), key=lambda r: (r.suite_name, r.rule_order, r.rule_id))


def rules_from_suite_json(text: str, target_table: str, first_id: int = 1) -> list[Rule]:
    """Rules of an expectation suite in JSON form ``{"expectation_suite_name", "expectations"}``."""
    suite = json.loads(text)
    out = []
    for i, exp in enumerate(suite.get("expectations", []), start=1):
        kw = exp.get("kwargs", {})
        out.append(Rule(first_id + i - 1, suite.get("expectation_suite_name", "default"), i,
                        exp["expectation_type"], kw.get("column"), kw.get("min_value"),
                        kw.get("max_value"), target_table))
    return out


def _within(value: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= F.lit(lo))
    if hi is not None:
        cond = cond & (value <= F.lit(hi))
    return cond


def _meta(rule: Rule) -> list[Column]:
    return [F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
            F.lit(rule.suite_name).alias("suite_name"),
            F.lit(rule.rule_order).cast("int").alias("rule_order"),
            F.lit(rule.expectation_type).alias("rule"),
            F.lit(rule.column).cast("string").alias("column")]


def _error_row(spark: SparkSession, rule: Rule, error: str) -> DataFrame:
    return spark.createDataFrame(
        [(rule.rule_id, rule.suite_name, rule.rule_order, rule.expectation_type, rule.column,
          False, None, None, error)], RESULT_SCHEMA)


def duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """One row: non-null rows whose value of ``column`` occurs more than once (all copies counted)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                      .cast("bigint").alias("unexpected"))


def evaluate_rules(spark: SparkSession, rules: list[Rule], targets: dict[str, DataFrame]) -> DataFrame:
    """One result row per rule: success, observed, unexpected_count and error.

    An unsupported rule type gives error 'unsupported'; a column absent from
    the target gives 'missing column'. Both fail with null counts.
    """
    parts: list[DataFrame] = []
    by_target: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.expectation_type not in SUPPORTED:
            parts.append(_error_row(spark, rule, "unsupported"))
        elif rule.target_table not in targets:
            parts.append(_error_row(spark, rule, "missing table"))
        elif rule.expectation_type != ROW_COUNT and rule.column not in targets[rule.target_table].columns:
            parts.append(_error_row(spark, rule, "missing column"))
        else:
            by_target.setdefault(rule.target_table, []).append(rule)

    for name, target_rules in by_target.items():
        parts.extend(_evaluate_target(targets[name], target_rules))

    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _result(rule: Rule, success: Column, observed: Column, unexpected: Column) -> Column:
    return F.struct(*_meta(rule), success.alias("success"), observed.cast("bigint").alias("observed"),
                    unexpected.cast("bigint").alias("unexpected_count"), F.lit(None).cast("string").alias("error"))


def _evaluate_target(df: DataFrame, rules: list[Rule]) -> list[DataFrame]:
    """Result rows of the supported rules of one table.

    The row count, every null count and the first uniqueness rule come from
    one grouping on that rule's column (the null key is its own group, so the
    group sizes add up to the row count); each further uniqueness column is
    one more grouping.
    """
    null_cols = sorted({r.column for r in rules if r.expectation_type == NOT_NULL})
    unique_cols = sorted({r.column for r in rules if r.expectation_type == UNIQUE})
    nulls = {c: f"_nulls_{i}" for i, c in enumerate(null_cols)}
    if unique_cols:
        key = unique_cols[0]
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                     *[F.count_if(F.col(c).isNull()).alias(a) for c, a in nulls.items()])
        stats = groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
            *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in nulls.values()],
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
            .alias("_dup"))
    else:
        key = None
        stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(a) for c, a in nulls.items()])
    rows, extra = [], []
    for rule in rules:
        if rule.expectation_type == ROW_COUNT:
            observed = F.col("_rows")
            rows.append(_result(rule, _within(observed, rule.min_value, rule.max_value), observed, F.lit(0)))
        elif rule.expectation_type == NOT_NULL:
            bad = F.col(nulls[rule.column])
            rows.append(_result(rule, bad == 0, bad, bad))
        elif rule.column == key:
            bad = F.col("_dup")
            rows.append(_result(rule, bad == 0, bad, bad))
        else:
            bad = F.col("unexpected")
            extra.append(duplicate_rows(df, rule.column).select(
                F.inline(F.array(_result(rule, bad == 0, bad, bad)))))
    return [stats.select(F.inline(F.array(*rows)))] + extra


def suite_verdict(results: DataFrame) -> bool:
    """True when every rule succeeded (one small aggregate)."""
    return bool(results.agg(F.coalesce(F.bool_and("success"), F.lit(True))).first()[0])


# Checks of the fail-fast gate, in order.
GATE_CHECKS = ("row_count", "not_null", "unique")


class GateFailed(RuntimeError):
    """Raised by :func:`enforce_gate` when a check fails."""


def gate_key(df: DataFrame, key: str | None = None) -> str:
    """The gate's key column: the given one, else order_id if present, else the first column."""
    if key:
        return key
    return "order_id" if "order_id" in df.columns else df.columns[0]


def gate(df: DataFrame, key: str | None = None) -> DataFrame:
    """Fail-fast gate: not empty, key not null, key unique, in that order.

    One shuffle on the key gives all three counts: the null key forms its
    own group, and a group of more than one non-null row is a repeat. One
    output row: key_column, rows, passed, failed_check (the first failing
    check or null) and bad_rows of that check.
    """
    key = gate_key(df, key)
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stats = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint").alias("repeats"),
    )
    failed = (F.when(F.col("rows") == 0, F.lit("row_count"))
              .when(F.col("nulls") > 0, F.lit("not_null"))
              .when(F.col("repeats") > 0, F.lit("unique")))
    bad = (F.when(F.col("rows") == 0, F.lit(0))
           .when(F.col("nulls") > 0, F.col("nulls"))
           .when(F.col("repeats") > 0, F.col("repeats"))
           .otherwise(F.lit(0))).cast("bigint")
    return stats.select(F.lit(key).alias("key_column"), "rows", failed.isNull().alias("passed"),
                        failed.alias("failed_check"), bad.alias("bad_rows"))


def enforce_gate(result: DataFrame) -> None:
    """Raise :class:`GateFailed` naming the first failed check, if any."""
    row = result.first()
    if not row["passed"]:
        raise GateFailed(f"check {row['failed_check']} failed on {row['key_column']}: "
                         f"{row['bad_rows']} bad rows of {row['rows']}")


def append_validation_run(results: DataFrame, run_id: int, history_path: str) -> None:
    """Add one run's rule results to the history table.

    The table is partitioned by run id and written with dynamic partition
    overwrite: a rerun of the same run id replaces only its own rows, and
    earlier runs are never rewritten.
    """
    (results.withColumn("run_id", F.lit(run_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(history_path))


def validation_report(history: DataFrame) -> DataFrame:
    """Per run and suite: passed, rules, failed rules and their ids (ascending)."""
    return history.groupBy("run_id", "suite_name").agg(
        F.bool_and("success").alias("passed"),
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("success")).alias("failed_rules"),
        F.sort_array(F.collect_list(F.when(~F.col("success"), F.col("rule_id")))).alias("failed_rule_ids"),
    )
