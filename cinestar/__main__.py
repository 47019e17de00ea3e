"""Run one job from the command line and show its result.

    python -m cinestar <job> <data_dir> [--rows N] [--checkpoint-dir DIR]
    python -m cinestar --list

``<job>`` is any job of ``cinestar.plans`` (for example ``star_refresh`` or
``top_directors``); ``<data_dir>`` is the folder of raw Parquet tables.
"""

from __future__ import annotations

import argparse
import inspect

from cinestar.plans import dashboard_jobs, load_jobs, prepare_jobs, refresh_jobs, star_jobs

MODULES = [load_jobs, prepare_jobs, star_jobs, dashboard_jobs, refresh_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] \
                    and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinestar", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder (spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"cinestar-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
