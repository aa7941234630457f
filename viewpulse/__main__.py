"""Command line: ``python -m viewpulse list`` or ``python -m viewpulse run NAME ROOT``."""

from __future__ import annotations

import argparse

from viewpulse.plans import JOBS
from viewpulse.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="viewpulse")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over the tables under ROOT")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("root")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="also write the result as Parquet to this new folder")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    df = JOBS[args.name](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
