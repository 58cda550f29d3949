"""Run one ready-made job from the command line.

    python -m strata <job> <tables-folder> [--out PATH] [--show N] [--set name=value ...]

The job reads the tables in ``tables-folder``; its result is written as
Parquet to ``--out`` (which must not exist yet) or shown. Jobs that store
tables put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from strata.jobs import checks, history, runs, silver, store, streams, tables

MODULES = (history, silver, checks, store, runs, streams, tables)


def find_job(name: str):
    """The job function called ``name``, taking (spark, folder, ...), or None."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    return None


def job_names() -> list[str]:
    """Names of every ready-made job."""
    names = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and find_job(name) is fn:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or args.folder is None:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    params = dict(item.split("=", 1) for item in args.set)
    spark = SparkSession.builder.appName(f"strata-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = job(spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
