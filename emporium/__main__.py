"""Run one job from the command line and write its result as Parquet.

    python -m emporium <job> <raw-data-folder> <output-folder>

``<job>`` is the name of a function in ``emporium.jobs`` (for example ``fct_orders``,
``build_warehouse`` or ``mart_rfm``). The session comes from ``spark-submit`` or, when run with
plain Python, is a local one with the recommended settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from emporium import jobs
from emporium.session import RECOMMENDED_CONF, local_session

# Helpers in the jobs module that are not jobs themselves.
_HELPERS = {"warehouse"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m emporium", description="Run one marketplace analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("output", help="folder to write the job's result to, as Parquet")
    args = parser.parse_args()
    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    if active is not None:
        for key, value in RECOMMENDED_CONF.items():
            if key.startswith("spark.sql."):
                spark.conf.set(key, value)
    getattr(jobs, args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
