"""Run one job from the command line.

    python -m tiffin JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N] [--explain]
    python -m tiffin --list

Without ``--out`` the first rows are printed; with it the whole result is
written to PATH (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tiffin import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tiffin", description="Run a marketplace job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the job's formatted plan instead of running it")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir or args.job not in job_names():
        parser.error("give a job from --list and a data folder")
    from pyspark.sql import SparkSession
    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"tiffin-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
