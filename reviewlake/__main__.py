"""Command line: run a warehouse job on an input folder.

    python -m reviewlake full-refresh /path/to/inputs [--clean]
    python -m reviewlake run hours_by_rating /path/to/inputs [--show 20]

``run`` accepts any ``*_job`` function of ``reviewlake.plans`` by its name
without the ``_job`` suffix and prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import json

from reviewlake.plans import analytics, comparisons, jobs, loading, quality, trends
from reviewlake.session import build_session

_MODULES = (jobs, analytics, quality, trends, comparisons)


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    if name == "csv_export":
        return loading.export_reviews_csv
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reviewlake")
    parser.add_argument("--master", default=None, help="Spark master; default: the platform's")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("full-refresh", help="staging, core, marts and the coefficient")
    refresh.add_argument("input_dir")
    refresh.add_argument("--clean", action="store_true")
    run = sub.add_parser("run", help="run one job and show its rows")
    run.add_argument("job")
    run.add_argument("input_dir")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "full-refresh":
        counts, coefficient = jobs.run_full_refresh(spark, args.input_dir, clean=args.clean)
        counts.show(truncate=False)
        print(json.dumps(coefficient))
    else:
        find_job(args.job)(spark, args.input_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
