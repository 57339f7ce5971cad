"""Command line: run the lakehouse refresh or any job over a folder of landed tables.

    python -m courtlake refresh SOURCE_DIR ROOT [--resume]
    python -m courtlake run JOB SOURCE_DIR [--rows N]
    python -m courtlake list

Use it through spark-submit (or with a configured SparkSession) so the session
carries the cluster's settings, ``spark.checkpoint.dir`` included.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from courtlake import jobs
from courtlake.plans import lakehouse


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build and store all nineteen tables under ROOT")
    refresh.add_argument("source_dir")
    refresh.add_argument("root")
    refresh.add_argument("--resume", action="store_true", help="continue the interrupted refresh under ROOT")
    run = sub.add_parser("run", help="run one job and show its first rows")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir")
    run.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"courtlake-{args.command}").getOrCreate()
    if args.command == "refresh":
        house = lakehouse.Lakehouse(spark, args.source_dir, args.root)
        house.run(resume=args.resume).show(truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.source_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
