"""Run one job from the command line and write its result as Parquet.

    python -m landverdict compliance_verdict /data/landing /data/out/verdict
    python -m landverdict --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="landverdict", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("landing_dir", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", nargs="?", help="Parquet folder to write (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.landing_dir or not args.output:
        parser.error("give a known job, a landing folder and an output folder")
    spark = build_session(f"landverdict-{args.job}", master=args.master)
    getattr(jobs, args.job)(spark, args.landing_dir).write.mode("errorifexists").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
