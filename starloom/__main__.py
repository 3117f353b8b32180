"""Command line: run one job over an extract folder, print the rows loaded and what it returns.

    python -m starloom fact_purchases --source /data/erp --warehouse /data/dw --as-of 2026-06-15
    python -m starloom warehouse_refresh --source /data/erp --warehouse /data/dw --as-of 2026-06-15
    python -m starloom --list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from starloom.plans import jobs, refresh
from starloom.session import build_session

REFRESHES = {
    "purchasing_mart": refresh.purchasing_mart_from_extract,
    "warehouse_refresh": refresh.warehouse_refresh_from_extract,
}


def job_table() -> dict:
    found = {name: fn for name, fn in vars(jobs).items()
             if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
             and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}
    found.update(REFRESHES)
    return found


def main(argv: list[str] | None = None) -> int:
    table = job_table()
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(table))
    parser.add_argument("--source", help="folder holding <table>.parquet files")
    parser.add_argument("--warehouse", help="warehouse root for loads (default: under spark.checkpoint.dir)")
    parser.add_argument("--as-of", help="run date, yyyy-mm-dd")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    fn = table[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "as_of" in params and args.as_of:
        kwargs["as_of"] = args.as_of
    if "warehouse_dir" in params and args.warehouse:
        kwargs["warehouse_dir"] = args.warehouse
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)  # loads report their rows there
    spark = build_session()
    if args.job in REFRESHES:
        if not (args.warehouse and args.as_of):
            parser.error("refreshes need --warehouse and --as-of")
        result = fn(spark, args.source, args.warehouse, args.as_of)
    else:
        result = fn(spark, args.source, **kwargs)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
