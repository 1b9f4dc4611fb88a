"""Run one job over a folder of tables from the command line.

    python -m ledgerflow list
    python -m ledgerflow diff_status /data/tables --out /data/results/diff_status
    python -m ledgerflow monthly_report /data/tables --show 20

Without ``--out`` or ``--show`` the job runs and its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerflow.plans import comparison, reporting, reservations, streams, upkeep

MODULES = (comparison, reporting, reservations, streams, upkeep)


def jobs() -> dict:
    """Every public ``(spark, base_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(f"{name:32s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job or missing tables folder; try: {parser.prog} list")
    from ledgerflow.session import build_session

    spark = build_session(f"ledgerflow-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
