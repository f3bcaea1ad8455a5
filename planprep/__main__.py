"""Run one job from the command line.

    spark-submit --py-files planprep.zip -m planprep dq_standard_checks /data/planning
    python -m planprep forecast_disaggregate_week_monday /data/planning --show 20

The job's result is shown (``--show N`` rows) or written as Parquet to
``--out``.  Jobs that persist their own tables also write below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from planprep.jobs import forecast, quality, streams
from planprep.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (forecast, quality, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            if list(params)[:2] == ["spark", "folder"] and "client" not in params and all(p.default is not p.empty for p in list(params.values())[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="planprep", description="Run a planning-data job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding one table per name")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"planprep {args.job}", master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
