"""Run one job from the command line.

    python -m lakeshift JOB SOURCE_DIR [--out PATH] [--master local[8]] [--show N]

JOB is one of the names printed by ``python -m lakeshift --list``. The job
reads the raw extracts in SOURCE_DIR; its result is written as Parquet to
PATH when given, otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from lakeshift.plans import profiles_jobs, race_laps, racing_jobs, results_history, shipments_jobs, trips_jobs

MODULES = (racing_jobs, race_laps, results_history, trips_jobs, profiles_jobs, shipments_jobs)


def available_jobs() -> dict:
    """Every job function (not the readers) of the job modules that takes (spark, source_dir)."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            public = not name.startswith(("_", "read_"))
            if callable(fn) and public and getattr(fn, "__module__", "") == module.__name__ and code:
                if code.co_varnames[:2] == ("spark", "source_dir"):
                    jobs[fn.__name__ if fn.__name__ != "job" else name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshift", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; see --list")
    from lakeshift.session import build_session

    spark = build_session(app_name=f"lakeshift-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
