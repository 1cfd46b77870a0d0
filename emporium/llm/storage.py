"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.session import run_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and go on from its files: later steps repeat no work, and a lost
    executor costs a new read only."""
    path = run_dir(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
