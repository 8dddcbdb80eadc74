"""Command line for the shop's jobs.

    python -m tidewater.plans.jobs list
    python -m tidewater.plans.jobs run NAME --data-dir DIR [--show N] [--out PATH]
    python -m tidewater.plans.jobs bronze-to-silver --bronze CSV_FOLDER --silver PATH [--format parquet]
    python -m tidewater.plans.jobs validate-silver --silver PATH [--key COLUMN] [--suite FILE.json]
    python -m tidewater.plans.jobs train --silver PATH --workspace PATH
    python -m tidewater.plans.jobs land-changes (--bootstrap SERVERS | --folder DIR [--glob PATTERN])
                                                 --lake PATH --checkpoint PATH [--every "1 minute"]
    python -m tidewater.plans.jobs tap-changes (--bootstrap SERVERS | --folder DIR [--glob PATTERN])

``run`` executes any named job over the stored tables of ``--data-dir`` and
prints or writes its result. The other commands are the end-to-end jobs on
real inputs: clean a bronze CSV export into the silver lake table, gate and
validate silver (exit status 1 when a check fails), and train, store and
record the order-total model from silver, and land every change topic into
its own image table (until the available input is processed, or
continuously with ``--every``). ``tap-changes`` prints every change message.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidewater.operators import quality
from tidewater.operators.silver import drop_incomplete_rows
from tidewater.session import build_session, join_path
from tidewater.sources import csvblocks, lake
from tidewater.sources.changes import ChangeSource
from tidewater.streaming import jobs as streaming


# Jobs whose result is a gate verdict: the command fails when the gate does.
GATES = ("gate_silver_orders",)


def bronze_to_silver(spark: SparkSession, bronze_csv: str, silver: str, fmt: str = "parquet") -> int:
    """Read the bronze CSV export (all text), drop incomplete rows, replace silver; returns silver rows."""
    clean = drop_incomplete_rows(csvblocks.read_csv_table(spark, bronze_csv))
    lake.write_table(clean, silver, fmt)
    return lake.read_table(spark, silver, fmt).count()


def validate_silver(spark: SparkSession, silver: str, key: str | None = None, suite_json: str | None = None,
                    fmt: str = "parquet") -> bool:
    """Run and print the whole suite, then gate the silver table (raises on the first failed check)."""
    table = lake.read_table(spark, silver, fmt)
    verdict = True
    if suite_json:
        with open(suite_json) as fh:
            rules = quality.rules_from_suite_json(fh.read(), "silver_orders")
        results = quality.evaluate_rules(spark, rules, {"silver_orders": table})
        results.show(truncate=False)
        verdict = quality.suite_verdict(results)
        print(f"suite {'passed' if verdict else 'failed'}")
    result = quality.gate(table, key)
    result.show(truncate=False)
    quality.enforce_gate(result)
    return verdict


def train(spark: SparkSession, silver: str, workspace: str, fmt: str = "parquet") -> dict:
    """Check, clean, split, fit, evaluate, store, register and record one model run from the silver table."""
    from tidewater.plans.orders import train_on
    run = train_on(spark, lake.read_table(spark, silver, fmt), workspace)
    spark.read.parquet(run["runs_path"]).where(f"run_id = '{run['run_id']}'").show(truncate=False)
    return run


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    from tidewater.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    b2s = sub.add_parser("bronze-to-silver")
    b2s.add_argument("--bronze", required=True)
    b2s.add_argument("--silver", required=True)
    b2s.add_argument("--format", default="parquet")
    val = sub.add_parser("validate-silver")
    val.add_argument("--silver", required=True)
    val.add_argument("--key")
    val.add_argument("--suite")
    val.add_argument("--format", default="parquet")
    lc = sub.add_parser("land-changes")
    tap = sub.add_parser("tap-changes")
    for command in (lc, tap):
        command.add_argument("--bootstrap")
        command.add_argument("--folder")
        command.add_argument("--glob", help="file name pattern of the records inside --folder")
    lc.add_argument("--format", default="parquet")
    lc.add_argument("--lake", required=True)
    lc.add_argument("--checkpoint", required=True)
    lc.add_argument("--every")
    tr = sub.add_parser("train")
    tr.add_argument("--silver", required=True)
    tr.add_argument("--workspace", required=True)
    tr.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session("tidewater")
    if args.command == "run":
        df = JOBS[args.name](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        if args.name in GATES:
            try:
                quality.enforce_gate(df)
            except quality.GateFailed as exc:
                print(f"gate failed: {exc}", file=sys.stderr)
                return 1
        return 0
    if args.command == "bronze-to-silver":
        print(f"silver rows: {bronze_to_silver(spark, args.bronze, args.silver, args.format)}")
        return 0
    if args.command == "validate-silver":
        try:
            return 0 if validate_silver(spark, args.silver, args.key, args.suite, args.format) else 1
        except quality.GateFailed as exc:
            print(f"validation failed: {exc}", file=sys.stderr)
            return 1
    if args.command == "train":
        print(train(spark, args.silver, args.workspace, args.format))
        return 0
    if args.command in ("land-changes", "tap-changes"):
        source = (ChangeSource(kafka_options={"kafka.bootstrap.servers": args.bootstrap}) if args.bootstrap
                  else ChangeSource(folder=args.folder, file_glob=args.glob))
        if args.command == "tap-changes":
            streaming.wait_all([streaming.raw_tap(spark, source)])
            return 0
        trigger = {"processingTime": args.every} if args.every else None
        query = streaming.land_tables(spark, source, args.lake, args.checkpoint, trigger=trigger, fmt=args.format)
        streaming.wait_all([query])
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
