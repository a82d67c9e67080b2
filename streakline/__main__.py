"""Run one job from the command line.

    python -m streakline JOB SOURCE_DIR [--output PATH] [--show N]

JOB is a job name from ``streakline.plans.jobs`` without the ``_job``
suffix (for example ``feature_snapshot`` or ``backfill_monthly_feature_store``).
The result is written as Parquet to ``--output`` when given, otherwise its
first rows are printed.  ``python -m streakline --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from streakline.plans import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streakline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("source_dir", nargs="?", help="folder with the three source tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.source_dir:
        parser.error("JOB and SOURCE_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"streakline-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
