"""Run a job from the command line: ``python -m plinth <job> <table-folder> [--out DIR] [--show N]``.

``python -m plinth --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from plinth.plans import map_jobs, ratings_jobs, spatial_jobs, stream_jobs, table_jobs, text_jobs, upkeep_jobs

_MODULES = (spatial_jobs, map_jobs, ratings_jobs, upkeep_jobs, table_jobs, text_jobs, stream_jobs)


def jobs() -> dict:
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plinth")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", default=None, help="run folder (default: under the work root)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"plinth-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
