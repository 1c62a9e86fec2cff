"""Run one job from the command line.

    python -m sparkwright <job> <data_dir> [--out PATH] [--rows N]

``<job>`` is any job function of ``sparkwright.plans`` or ``sparkwright.streaming`` that takes
``(spark, data_dir)``, e.g. ``credit_study`` or ``feed_batch_line_count``. The result is shown
(``--rows``) or written as Parquet to ``--out``. ``python -m sparkwright --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

JOB_MODULES = [
    "sparkwright.plans.credit", "sparkwright.plans.bank", "sparkwright.plans.sms", "sparkwright.plans.cars",
    "sparkwright.plans.mpg", "sparkwright.plans.flowers", "sparkwright.plans.staff", "sparkwright.plans.ratings",
    "sparkwright.plans.feed", "sparkwright.streaming.feed",
]


def jobs() -> dict:
    """Public functions whose parameters start with ``spark, data_dir``."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m sparkwright")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"sparkwright-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
