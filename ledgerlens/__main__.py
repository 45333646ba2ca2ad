"""Run one job from the command line and write its result.

    python -m ledgerlens <job> <data_dir> <output_folder> [--format parquet|csv|json] [--master local[*]]
    python -m ledgerlens --list

``<job>`` is the name of a function in ``ledgerlens.jobs.*`` taking
(spark, data_dir), e.g. ``subcontractor_kpis`` or ``invoice_audit_batch``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("audit", "analytics", "quality", "workorders", "streaming", "lake", "models", "oversight", "history", "settlement")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"ledgerlens.jobs.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = "DataFrame" in str(signature.return_annotation)
            if fn.__module__ == module.__name__ and not fn_name.startswith("_") and params[:2] == ["spark", "data_dir"] and returns_frame:
                jobs[fn_name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a ledgerlens job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; use --list")
    from pyspark.sql import SparkSession

    from ledgerlens.session import build_session

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, f"ledgerlens-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
