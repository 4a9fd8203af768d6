"""Run one job over a folder of input tables and write its result as Parquet.

    python -m cardwatch.plans risk_alerts /data/tables /data/out/risk_alerts
    python -m cardwatch.plans --list

The session gets the settings of :func:`cardwatch.session.build_session`;
``--master`` and ``--shuffle-partitions`` override the cluster defaults.
Stored tables and checkpoints go below ``spark.checkpoint.dir``. Alert
thresholds come from the settings ``spark.cardwatch.amountThreshold``,
``countThreshold`` and ``deviceThreshold``, or from the options of that name.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from cardwatch.config import RiskConfig
from cardwatch.plans import jobs
from cardwatch.session import build_session


def job_names() -> list[str]:
    """Public jobs of :mod:`cardwatch.plans.jobs` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if takes_folder and rest_optional and sig.return_annotation in ("DataFrame", DataFrame):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardwatch.plans", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="output folder (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    thresholds = ("amountThreshold", "countThreshold", "deviceThreshold")
    for name in thresholds:
        parser.add_argument(f"--{name.removesuffix('Threshold')}-threshold", dest=name, type=float, default=None)
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("job, tables and out are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"cardwatch-{args.job}", args.master, args.shuffle_partitions)
    job = getattr(jobs, args.job)
    for name in thresholds:
        if getattr(args, name) is not None:
            spark.conf.set(f"spark.cardwatch.{name}", f"{getattr(args, name):g}")
    config = {"config": RiskConfig.from_session(spark)} if "config" in inspect.signature(job).parameters else {}
    job(spark, args.tables, **config).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
