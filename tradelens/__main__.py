"""Run one job from the command line.

    python -m tradelens list
    python -m tradelens run JOB ROOT [--out PATH] [--show N] [--master local[*]]

ROOT is the folder holding the raw tables (one Parquet file or folder per
table). With --out the result is written as Parquet; otherwise the first rows
are shown.
"""

from __future__ import annotations

import argparse

from tradelens.plans.registry import JOBS
from tradelens.session import build_session


def main(argv=None) -> None:
    """Parse the command line and list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="tradelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
