"""Run one job over a folder of stored tables and write its result as Parquet.

    python -m essflow JOB TABLES_DIR OUT_DIR [--show N]

JOB is the name of a job function in ``essflow.plans`` (for example ``alarm_records``,
``wide_rows``, ``expand_messages`` or ``reading_stream``).
"""

from __future__ import annotations

import argparse
import sys

from essflow.plans import pack_jobs, readings_jobs, series_jobs, stream_jobs, topic_jobs, write_jobs

MODULES = (readings_jobs, pack_jobs, topic_jobs, series_jobs, write_jobs, stream_jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m essflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    from pyspark.sql import SparkSession

    from essflow.session import DEFAULT_CONF, ensure_checkpoint_dir

    builder = SparkSession.builder.appName(f"essflow-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = job(spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.out_dir)
    if args.show:
        spark.read.parquet(args.out_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
