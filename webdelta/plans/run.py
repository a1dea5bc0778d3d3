"""Run any job from the command line.

    python -m webdelta.plans.run --list
    python -m webdelta.plans.run visit_totals --data-dir /data/exports --out-dir /data/metrics \\
        [--conf spark.webdelta.threshold=15 ...] [--result /data/results/visit_totals] [--show 20]

``--out-dir`` is where jobs write the tables they own; ``--result`` writes the
returned rows as Parquet, otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from webdelta.plans import (
    compare_jobs, goal_jobs, history_jobs, ingest_jobs, journey_jobs, page_jobs, report_jobs,
    site_comparison, site_jobs, traffic_jobs, url_jobs,
)
from webdelta.session import OUTPUT_DIR_CONF, build_session
from webdelta.streaming import jobs as stream_jobs

JOB_MODULES = [site_jobs, url_jobs, goal_jobs, compare_jobs, report_jobs, ingest_jobs,
               traffic_jobs, journey_jobs, page_jobs, history_jobs, site_comparison, stream_jobs]


def available_jobs() -> dict[str, Callable]:
    """Job name (without the ``_job`` suffix) -> function of (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[:-len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    p = argparse.ArgumentParser(prog="webdelta.plans.run", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    p.add_argument("--data-dir", help="export folder with <table>.parquet per table")
    p.add_argument("--out-dir", help="folder for the tables the job writes")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                   help="session setting, for example spark.webdelta.sitePattern=...")
    p.add_argument("--result", help="write the returned rows as Parquet here")
    p.add_argument("--show", type=int, default=20, help="rows to print when --result is not set")
    p.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = p.parse_args(sys.argv[1:] if argv is None else argv)
    if args.list:
        for name, fn in jobs.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not args.job or not args.data_dir or not args.out_dir:
        p.error("JOB, --data-dir and --out-dir are required")
    spark = build_session(f"webdelta-{args.job}", master=args.master)
    spark.conf.set(OUTPUT_DIR_CONF, args.out_dir)
    for item in args.conf:
        key, _, value = item.partition("=")
        spark.conf.set(key, value)
    df = jobs[args.job](spark, args.data_dir)
    if args.result:
        df.write.mode("overwrite").parquet(args.result)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
