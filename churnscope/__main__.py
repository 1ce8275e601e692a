"""Run one job by name: ``python -m churnscope <job> <data_dir> [--show N] [--out PATH]``.

Jobs are the public functions of the ``churnscope.plans`` modules that take
``(spark, data_dir)`` (other parameters keep their defaults) and return a
DataFrame.  ``python -m churnscope --list`` prints their names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame

from churnscope.session import build_session

PLAN_MODULES = ["csv_tables", "customers", "dashboard", "deliveries", "listings", "modelling",
                "reports", "snapshots", "streams"]


def jobs() -> dict:
    """Job name -> function, for every public (spark, data_dir, ...) plan function."""
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"churnscope.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if ([p.name for p in params[:2]] == ["spark", "data_dir"] and optional
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and print (and optionally write) its rows."""
    parser = argparse.ArgumentParser(prog="churnscope", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of input tables")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
