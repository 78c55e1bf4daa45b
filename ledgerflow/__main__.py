"""Run one job over a folder of tables and store its result as Parquet.

    python -m ledgerflow list
    python -m ledgerflow run pivot_accounts /data/tables /data/out/accounts

The session comes from spark-submit or a local master; its
``spark.checkpoint.dir`` must name a shared folder for jobs that write
scratch tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import acquire, analyse, clean, convert, vectors


def available_jobs() -> dict:
    jobs = {}
    for mod in (analyse, clean, convert, acquire, vectors):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    run.add_argument("--master", help="Spark master when not run under spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    builder = SparkSession.builder.appName(f"ledgerflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    jobs[args.job](spark, args.tables).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
