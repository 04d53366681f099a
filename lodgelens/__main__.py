"""Command line: run one job over a data folder and show or store its result.

    python -m lodgelens top_neighborhoods /data/market
    python -m lodgelens enrich_listings /data/market --output /data/out/enriched --format parquet
    python -m lodgelens score_price /data/market --price 120 --neighbourhood "Old Quay" --room-type private
    python -m lodgelens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import partial

from lodgelens import jobs


def available_jobs() -> dict:
    """Jobs of :mod:`lodgelens.jobs` that need ``(spark, data_dir)`` only."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith(("_", "load_")):
            continue
        params = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
        if params == ["spark", "data_dir"] and name != "store_dir":
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lodgelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with listings, calendar and reviews Parquet tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--price", type=float, help="score_price: the candidate nightly price")
    parser.add_argument("--neighbourhood", help="score_price: where the listing is")
    parser.add_argument("--room-type", help="score_price: pattern for comparable room types")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.price is not None:
        registry["score_price"] = partial(
            jobs.score_price, price=args.price, neighbourhood=args.neighbourhood, room_type=args.room_type)
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.job or not args.data_dir or args.job not in registry:
        parser.error("give a job from --list and a data folder")
    from pyspark.sql import SparkSession

    from lodgelens.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
