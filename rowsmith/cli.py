"""Run one job from the command line and write its result as a Parquet table.

    spark-submit --py-files rowsmith.zip rowsmith/cli.py department_stats /data/hr --out /data/reports/department_stats
    python -m rowsmith csv_to_reports /data/hr/exports --out /data/reports/employees --as-of 2026-12-31
    python -m rowsmith --list

The job names are the functions of ``rowsmith.plans.jobs`` that take ``(spark, data_dir)``, and perhaps the reporting
day as ``as_of``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from rowsmith.plans import jobs


# Tables that the jobs start from.
INPUTS = {"clean", "export_lines", "featured", "master", "records", "staged"}


def job_names() -> list[str]:
    """Names of the jobs that take (spark, data_dir) and are meant to be run."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in INPUTS or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowsmith", description="Run a rowsmith job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding staff_export, staff_master and export_lines; for csv_to_reports, CSV files")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting); otherwise show it")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="reporting day, YYYY-MM-DD (default: today)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"rowsmith {args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    day = {"as_of": args.as_of} if "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.data_dir, **day)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
