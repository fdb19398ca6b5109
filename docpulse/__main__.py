"""Command line: run one job over a folder of input tables and write or show its result.

    spark-submit --py-files docpulse.zip -m docpulse popular_content /data/activity --out /tables/popular
    python -m docpulse monthly_top_content /data/activity --show 20
    python -m docpulse --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from docpulse.plans import content, events, live, logs, privacy, ratings

MODULES = (logs, events, ratings, content, privacy, live)


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "root"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing input folder")

    from docpulse.session import build_session

    spark = build_session(args.master or "local[*]") if args.master else _active_or_new()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


def _active_or_new():
    from pyspark.sql import SparkSession

    from docpulse.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("docpulse")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
