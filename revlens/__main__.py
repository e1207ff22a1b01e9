"""Run one job from the command line.

    python -m revlens yearly_summary /data/orders            # show the result
    python -m revlens yearly_summary /data/orders --out /data/reports/yearly
    python -m revlens --list

``/data/orders`` is the folder holding ``order_facts.parquet`` and the other
tables. ``--out`` writes the result as Parquet (replacing earlier output)
instead of showing it. Jobs that write tables of their own put them under
the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .operators import (
    dimensions,
    explore,
    filters,
    growth,
    kpis,
    measures,
    periods,
    quality,
    reports,
    time_measures,
)
from .session import build_session

_OPERATOR_MODULES = (reports, explore, growth, kpis, measures, time_measures, dimensions, quality, filters, periods)


def describe(name: str, fn) -> str:
    """First line of the job's docstring, or of the operator it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        for module in _OPERATOR_MODULES:
            op = getattr(module, name, None)
            if callable(op) and inspect.getdoc(op):
                doc = inspect.getdoc(op)
                break
    return (doc or "").splitlines()[0] if doc else ""


def available_jobs() -> dict:
    """Every job of :mod:`revlens.jobs` that takes ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name not in ("output_dir", "current_output"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revlens", description="Run one revlens job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding order_facts.parquet and the other tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {describe(name, fn)}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required (or --list)")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(master=args.master, app_name=f"revlens-{args.job}")
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
