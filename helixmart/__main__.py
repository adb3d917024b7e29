"""Command line: ``python -m helixmart <command> ...`` (or through spark-submit).

Commands:
  ingest  --source ROOT --version V --out DIR [--datasets a,b]   land a release
  build   --release ROOT --out DIR [--version V]                 build and publish the mart
  run     JOB --release ROOT --output DIR                        run any job, write its result as Parquet
  list                                                           list the job names
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from helixmart import jobs
from helixmart.session import build_session


def job_names() -> list[str]:
    """Jobs callable as ``job(spark, release_root)``."""
    names = []
    for name, fn in vars(jobs).items():
        if not inspect.isfunction(fn) or fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        signature = inspect.signature(fn)
        params = list(signature.parameters.values())
        if signature.return_annotation in ("DataFrame", DataFrame) \
                and [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="helixmart")
    parser.add_argument("--master", default=None, help="Spark master; default: chosen by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--source", required=True)
    p.add_argument("--version", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--datasets", default="all")
    p = sub.add_parser("build")
    p.add_argument("--release", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--version", default=None)
    p = sub.add_parser("run")
    p.add_argument("job", choices=job_names())
    p.add_argument("--release", required=True)
    p.add_argument("--output", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    # A session that already runs keeps its settings.
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "ingest":
        from helixmart.sources.release import ingest_release
        report = ingest_release(spark, args.source, args.version, args.out, args.datasets.split(","))
        report.show(truncate=False)
        return 0 if all(r.ok for r in report.collect()) else 1
    if args.command == "build":
        print(jobs.build_mart(spark, args.release, args.out, args.version))
        return 0
    getattr(jobs, args.job)(spark, args.release).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
