"""Command line: list the jobs, or run one over a folder of tables.

    python -m answerscope list
    python -m answerscope run tag_trend /data/dump --param tag=python --show 20
    python -m answerscope run user_location_geo /data/dump --out /data/serving/geo

Parameters are passed as ``name=value``; values are read as JSON when they parse (numbers,
lists, booleans), else as text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from answerscope.plans import (answerer_counts, answers, dump_analytics, dumps, experts, forecasts, graphs, locations, map_update,
                               models, place_search, serving, suggestions, trend_breaks, trends)
from answerscope.session import build_session
from answerscope.streaming import geocode_retries
from answerscope.streaming import jobs as streaming_jobs

_MODULES = [trends, forecasts, trend_breaks, experts, locations, place_search, answers, answerer_counts, suggestions, dumps,
            dump_analytics, map_update, serving, graphs, models, streaming_jobs, geocode_retries]


def jobs() -> dict:
    """Every public job of the plans and streaming modules: functions of (spark, root, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="answerscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the tables as <name>.parquet")
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"answerscope-{args.job}", master=args.master)
    result = registry[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
