"""Command line: run one ledger job and write or show its result.

    python -m spendlens monthly_comparison /data/ledger \\
        --param start="2024-01-01 00:00:00" --param end="2024-12-31 00:00:00" \\
        --out /data/reports/monthly_comparison

    spark-submit spendlens/__main__.py dashboard_summary /data/ledger --out /data/dash

    python -m spendlens --list

Parameters are passed as ``--param name=value`` (text; integers and
``true``/``false`` are converted). Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spendlens.functions import sql as sql_functions
from spendlens.plans import batch, exports, reports
from spendlens.session import build_session
from spendlens.streaming import jobs as stream_jobs

MODULES = (reports, batch, exports, stream_jobs, sql_functions)


def available_jobs() -> dict:
    """Every function of the job modules that takes ``(spark, base_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and name not in found:
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlens", description="Run one ledger job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder of ledger tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = " ".join((jobs[name].__doc__ or "").split()).split(". ")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, app_name=f"spendlens-{args.job}")
    result = jobs[args.job](spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
