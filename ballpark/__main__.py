"""Command line: load a season, run one job, or list the jobs.

    python -m ballpark load  --feeds FOLDER --target FOLDER [--csv] [--fail] [--scratch FOLDER]
    python -m ballpark query NAME --feeds FOLDER [--limit N] [--scratch FOLDER]
    python -m ballpark list

Intermediate tables go to the folder in ``spark.checkpoint.dir``, which all executors must share; ``--scratch`` sets it.
"""

from __future__ import annotations

import argparse
import inspect

from ballpark.plans import jobs, load
from ballpark.session import build_session
from ballpark.sources.feeds import read_feeds
from ballpark.sources.tables import table_path


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ballpark")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load", help="load the three tables and the rejects table")
    p_load.add_argument("--feeds", required=True, help="folder of feed tables, or a CSV snapshot tree with --csv")
    p_load.add_argument("--target", required=True)
    p_load.add_argument("--csv", action="store_true")
    p_load.add_argument("--fail", action="store_true", help="stop when any game fails a check")
    p_query = sub.add_parser("query", help="run one job over a folder of feed tables and show its rows")
    p_query.add_argument("name", choices=job_names())
    p_query.add_argument("--feeds", required=True)
    p_query.add_argument("--limit", type=int, default=50)
    for command in (p_load, p_query):
        command.add_argument("--scratch", help="shared folder for intermediate tables, if spark.checkpoint.dir is not set")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(conf={"spark.checkpoint.dir": args.scratch} if args.scratch else None)
    if args.command == "load":
        on_violation = "fail" if args.fail else "quarantine"
        if args.csv:
            load.load_deliveries(spark, args.feeds, args.target, on_violation).show(truncate=False)
            spark.read.parquet(table_path(args.target, load.SKIPPED)).show(truncate=False)
        else:
            load.load_season(spark, read_feeds(spark, args.feeds), args.target, on_violation).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.feeds).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
