"""Command line: refresh the warehouse, or run one job and write its result.

    python -m ledgerline refresh --source /drop --warehouse /shared/warehouse --format csv
    python -m ledgerline run report_customers --source /extracts --output /shared/out/report_customers
    python -m ledgerline list

Submit it with ``spark-submit -m`` style launchers or any driver that runs a
Python module; the session takes its cluster settings from the launcher.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date, datetime

from ledgerline import AS_OF, jobs
from ledgerline.plans import loads
from ledgerline.session import build_session
from ledgerline.sources.warehouse import Warehouse

JOB_NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    and name not in {"bronze_tables", "silver_tables", "customer_dimension", "product_dimension"}
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load bronze, silver and gold from a drop of extracts")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--format", choices=["csv", "parquet"], default="csv")
    refresh.add_argument("--as-of", default=date.today().isoformat(), help="defaults to today")
    refresh.add_argument("--load-time", default=None, help="defaults to now")
    refresh.add_argument("--resume", action="store_true", help="complete the last refresh if it stopped")
    run = sub.add_parser("run", help="run one job over Parquet extracts and write its result")
    run.add_argument("job", choices=JOB_NAMES)
    run.add_argument("--source", required=True)
    run.add_argument("--output", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(JOB_NAMES))
        return 0
    spark = build_session("ledgerline")
    if args.command == "refresh":
        load_time = args.load_time or datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        audit = loads.refresh_warehouse(
            Warehouse(spark, args.warehouse), args.source, fmt=args.format, as_of=args.as_of, load_time=load_time, resume=args.resume
        )
        audit.frame().show(truncate=False)
        return 0
    getattr(jobs, args.job)(spark, args.source).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
