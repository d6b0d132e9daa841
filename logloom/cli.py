"""Run one batch job over a data folder and write its result as Parquet.

    spark-submit -m logloom.cli logs.topic_counts /data/tables /data/out/topic_counts

The job is named ``<module>.<function>`` within :mod:`logloom.plans`; the data
folder holds one Parquet table per name.
"""

from __future__ import annotations

import importlib
import sys

from logloom.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module or not func:
        raise SystemExit(f"name a job as <module>.<function>, e.g. logs.topic_counts (got {name!r})")
    return getattr(importlib.import_module(f"logloom.plans.{module}"), func)


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit("usage: logloom.cli <module>.<function> <data_dir> <output_dir>")
    job, data_dir, output = argv
    spark = build_session(app=f"logloom-{job}")
    resolve(job)(spark, data_dir).write.mode("errorifexists").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
