"""Run one job over a folder of landed tables and store its result as Parquet.

    python -m tunegraph JOB DATA_DIR OUT_DIR [--master local[8]] [--show N]
                        [--order-by COLUMN ...] [--top N]

JOB is a function name of ``tunegraph.jobs`` (for example ``country_avg_stats``).
OUT_DIR must not exist yet; the result is written there by the executors. With --order-by its
rows are sorted from the largest values of these columns down, and --top keeps the first N of them.
"""

from __future__ import annotations

import argparse
import inspect

from tunegraph import jobs
from tunegraph.operators.analytics import largest_first
from tunegraph.session import build_session


def available_jobs() -> dict:
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name != "catalog_graph":
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tunegraph", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("out_dir", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=0, help="also print the first N result rows")
    parser.add_argument("--order-by", nargs="+", help="sort the result by these columns, largest value first")
    parser.add_argument("--top", type=int, help="keep only the first N rows of that order")
    args = parser.parse_args(argv)
    if args.top is not None and not args.order_by:
        parser.error("--top needs --order-by")
    spark = build_session(app_name=f"tunegraph-{args.job}", master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.order_by:
        result = largest_first(result, args.order_by, args.top)
    result.write.mode("error").parquet(args.out_dir)
    if args.show:
        spark.read.parquet(args.out_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
