"""Run one query from the command line.

    python -m mercato <query> <tables_dir> [--out <new folder>] [--show <rows>]

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet into a new folder. ``python -m mercato --list`` names the
queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mercato import jobs


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mercato", description="Run one marketplace or funnel query.")
    parser.add_argument("query", nargs="?", help="query name, e.g. revenue_by_state")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.tables_dir:
        parser.error("name a query (see --list) and a tables folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"mercato {args.query}").getOrCreate()
    df = getattr(jobs, args.query)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
