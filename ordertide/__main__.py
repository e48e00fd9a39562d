"""Run one job from the command line and show its result.

    python -m ordertide <job> <data_dir> [--param NAME=VALUE ...] [--rows N] [--out PATH]

``job`` is the name of a function in ``ordertide.plans`` (for example
``latest_orders`` or ``route_counts``); ``--param`` passes its keyword
parameters (``k=50``, ``topic=orders.backfill``; numbers and true/false
are converted).  With ``--out`` the full result is written as Parquet
instead of shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ordertide.plans import consumer_jobs, document_jobs, publish_jobs, stream_jobs, table_jobs, topic_jobs

MODULES = (topic_jobs, table_jobs, consumer_jobs, document_jobs, stream_jobs, publish_jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def parse_param(text: str) -> tuple[str, object]:
    """``NAME=VALUE`` with VALUE read as an int, a float, a boolean or text."""
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"--param needs NAME=VALUE, got {text!r}")
    if value.lower() in ("true", "false"):
        return name, value.lower() == "true"
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ordertide", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the whole result as Parquet here")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"ordertide-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **dict(parse_param(p) for p in args.param))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
