"""Run one ready-made query from the command line.

    python -m slicekeeper.queries NAME TABLES_FOLDER [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from slicekeeper.queries import archiving, events, expiring, reporting, restoring, selection

MODULES = (selection, archiving, restoring, expiring, reporting, events)


def find(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m slicekeeper.queries", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="query name, e.g. due_days or archive_run")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    fn = find(args.name)
    if fn is None:
        names = sorted(n for m in MODULES for n in dir(m) if find(n) is not None)
        parser.error(f"unknown query {args.name!r}; known: {', '.join(names)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"slicekeeper-{args.name}").getOrCreate()
    df = fn(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
