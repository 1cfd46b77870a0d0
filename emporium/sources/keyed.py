"""A keyed table that takes upserts by hash bucket.

Rows live in ``buckets`` hash buckets of their key. An upsert rewrites only the buckets its rows
fall in: the current rows of those buckets and the new rows are merged by a caller-supplied
DataFrame function, written as one new version folder (partitioned by bucket), and then each
rewritten bucket is committed by appending one row per bucket to the commit log. Readers take the
newest committed version of every bucket, so a bucket is never seen half written. Merges must be
idempotent (re-applying a batch gives the same rows), which makes a replayed batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from emporium.sources.tables import next_version, read_or_empty

BUCKET_COMMIT_SCHEMA = StructType([
    StructField("bucket", IntegerType(), False),
    StructField("version", StringType(), False),
    StructField("path", StringType(), False),
])


def key_bucket(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, self.commit_log, BUCKET_COMMIT_SCHEMA)

    def _current_paths(self, only: list[int] | None = None) -> list[str]:
        log = self._log()
        if only is not None:
            log = log.where(F.col("bucket").isin(*only))
        newest = Window.partitionBy("bucket").orderBy(F.col("version").desc())
        latest = log.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
        # One row per bucket: bounded by the bucket count.
        return [r.path for r in latest.select("path").collect()]

    def read(self) -> DataFrame:
        paths = self._current_paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``rows`` into the table; ``merge(old, new)`` maps the stored rows of the touched
        buckets and the new rows (both with the table's columns) to the rows to keep."""
        staged = rows.select(*[F.col(f.name) for f in self.schema.fields]).withColumn("_bucket", key_bucket(self.keys, self.buckets))
        # The touched bucket numbers: at most ``buckets`` small integers.
        touched = sorted(r[0] for r in staged.select("_bucket").distinct().collect())
        if not touched:
            return
        old_paths = self._current_paths(touched)
        new = staged.drop("_bucket")
        if old_paths:
            old = self.spark.read.schema(self.schema).parquet(*old_paths)
        else:
            old = self.spark.createDataFrame([], self.schema)
        merged = merge(old, new).select(*[F.col(f.name) for f in self.schema.fields])
        version = next_version(self._log())
        folder = f"{self.root}/version={version}"
        (merged.withColumn("bucket", key_bucket(self.keys, self.buckets))
         .repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder))
        # Every touched bucket is committed, also one the merge emptied, with an empty folder.
        layout = StructType([*self.schema.fields, StructField("bucket", IntegerType())])
        written = {r[0] for r in self.spark.read.schema(layout).parquet(folder).select("bucket").distinct().collect()}
        for b in set(touched) - written:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{folder}/bucket={b}")
        entries = [(b, version, f"{folder}/bucket={b}") for b in touched]
        self.spark.createDataFrame(entries, BUCKET_COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commit_log)
