"""Run one job over a data set folder and write its result as Parquet.

    python -m starmart <job> <base_dir> <output_dir> [setting=value ...]
    python -m starmart revenue_trend /data/retail /data/reports/trend as_of=2024-09-30
    python -m starmart metric_query /data/retail /data/reports/units measures=total_units by=order_month,store_region
    python -m starmart --list
    spark-submit --py-files starmart.zip starmart/__main__.py <job> <base_dir> <output_dir>

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from starmart import jobs
from starmart.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def settings(job: Callable, given: list[str]) -> dict:
    """``name=value`` arguments as the job's parameters, each read as the type of its default.

    Lists are separated by commas; a list of requests is JSON.
    """
    defaults = {p.name: p.default for p in inspect.signature(job).parameters.values() if p.default is not p.empty}
    found = {}
    for item in given:
        name, _, value = item.partition("=")
        if name not in defaults:
            raise ValueError(f"unknown setting {name!r}; this job takes {sorted(defaults) or 'none'}")
        default = defaults[name]
        if isinstance(default, (dt.date, dt.datetime)):
            found[name] = type(default).fromisoformat(value)
        elif isinstance(default, tuple):
            found[name] = json.loads(value) if isinstance(default[0], dict) else [v for v in value.split(",") if v]
        else:
            found[name] = type(default)(value)
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available()
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding {table}.parquet extracts")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("settings", nargs="*", help="name=value for the job's own parameters, such as as_of=2024-09-30")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.base_dir and args.output_dir):
        parser.error("job, base_dir and output_dir are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        chosen = settings(registry[args.job], args.settings)
    except ValueError as problem:
        parser.error(str(problem))
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    registry[args.job](spark, args.base_dir, **chosen).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
