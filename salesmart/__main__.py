"""Run one job from the command line (for example under spark-submit).

    python -m salesmart JOB TABLES_FOLDER [--show N]

JOB is a job of ``salesmart.plans.jobs`` that takes (spark, tables folder);
the session comes from the environment (spark-submit, spark-defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salesmart.plans import jobs


def available_jobs() -> dict[str, object]:
    """Public functions of ``salesmart.plans.jobs`` taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m salesmart", description="Run one salesmart job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding mock_data.parquet and the other input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
