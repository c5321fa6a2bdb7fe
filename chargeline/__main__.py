"""Run one job from the command line.

    python -m chargeline JOB FOLDER [--output PATH] [--rows N]

JOB is the name of a function in ``chargeline.jobs``, ``chargeline.plans.jobs``
or ``chargeline.streaming.jobs``; FOLDER holds the tables.  With ``--output``
the result is written as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chargeline import jobs
from chargeline.plans import jobs as plan_jobs
from chargeline.streaming import jobs as stream_jobs

CATALOGUES = (jobs, plan_jobs, stream_jobs)


def find_job(name: str):
    for catalogue in CATALOGUES:
        job = getattr(catalogue, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m chargeline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"chargeline-{args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
