"""Run one job from the command line.

    python -m keelson <workload> <job> <input-folder> [--output FOLDER] [--format parquet|csv]
                      [--show N]

``workload`` is ``marketplace``, ``experiment`` or ``outcome``; ``job`` is a function of
``keelson.plans.<workload>.queries`` (for example ``rate_by_channel`` or ``roas``). The session
comes from the environment (``spark-submit`` settings or a local default). With ``--output`` the
result is written to a new folder under FOLDER; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from keelson.session import fresh_folder

WORKLOADS = ("marketplace", "experiment", "outcome")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="python -m keelson", description=__doc__.split("\n")[0])
    parser.add_argument("workload", choices=WORKLOADS)
    parser.add_argument("job")
    parser.add_argument("input_folder")
    parser.add_argument("--output")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    queries = importlib.import_module(f"keelson.plans.{args.workload}.queries")
    job = getattr(queries, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        names = sorted(n for n, v in vars(queries).items()
                       if callable(v) and not n.startswith("_")
                       and getattr(v, "__module__", "") == queries.__name__)
        parser.error(f"unknown job {args.job!r}; {args.workload} jobs: {', '.join(names)}")

    spark = SparkSession.builder.appName(f"keelson-{args.workload}-{args.job}").getOrCreate()
    result = job(spark, args.input_folder)
    if args.output:
        path = fresh_folder(args.output, f"{args.workload}-{args.job}")
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).option("ignoreLeadingWhiteSpace", False) \
                  .option("ignoreTrailingWhiteSpace", False).csv(path)
        else:
            writer.parquet(path)
        print(path)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
