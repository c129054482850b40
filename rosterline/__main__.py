"""Run a named job from the command line.

    python -m rosterline cme_full_load /data/cme
    python -m rosterline hcp_directory /data/cme --out /data/out/hcp_directory

Without ``--out`` the result is printed; with it, the result is written as
Parquet. Under ``spark-submit`` the session comes from the submit settings;
otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from rosterline import jobs
from rosterline.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rosterline", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--store", dest="store_dir", help="folder of stored tables that this run continues")
    parser.add_argument("--source", help="source name that goes into the keys")
    parser.add_argument("--area", dest="therapeutic_area", help="therapeutic area of the activities")
    parser.add_argument("--run-time", type=datetime.fromisoformat, help="time to stamp on stored rows")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {k: v for k in ("store_dir", "source", "therapeutic_area", "run_time") if (v := getattr(args, k)) is not None}
    if unknown := sorted(given.keys() - inspect.signature(job).parameters.keys()):
        parser.error(f"{args.job} takes no {', '.join(unknown)}")

    builder = SparkSession.builder.appName(f"rosterline {args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    result = job(spark, args.data_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
