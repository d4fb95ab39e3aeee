"""Run one job from the command line.

    python -m tableworks employee_customer_volume /data/orders
    python -m tableworks --list

The job reads its tables from the source folder, writes its output under the
session's ``spark.checkpoint.dir`` and prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tableworks.plans import (
    audience, checks, exports, incremental, loads, maintenance, pairs, pricing, reports, workflows,
)
from tableworks.streaming import order_counts, sessions

JOBS = {
    name.removeprefix("run_"): getattr(module, name)
    for module in (reports, checks, maintenance, loads, exports, workflows, incremental, pricing, audience, pairs,
                   order_counts, sessions)
    for name in dir(module)
    if name.startswith("run_") and getattr(getattr(module, name), "__module__", None) == module.__name__
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tableworks", description="Run one tableworks job.")
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    spark = SparkSession.builder.appName(f"tableworks {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
