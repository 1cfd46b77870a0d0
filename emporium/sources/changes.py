"""A keyed table kept as batches of changed rows.

Each batch writes only its own rows, to a folder of its own, and is committed by one row in a log.
Reading keeps, of every key, the row of the newest batch. So a batch costs what it changes, however
large the table has become; ``merge`` writes the table out as a single batch now and then, so that
readers do not look through ever more changes. A batch that is applied again after a stop replaces
its first attempt. Folders that readers no longer need are left in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.operators.dedup import keep_first
from emporium.sources.tables import next_version, read_or_empty

CHANGE_LOG_SCHEMA = StructType([
    StructField("version", StringType(), False),
    StructField("batch", LongType(), False),
    StructField("merged", LongType(), False),
    StructField("path", StringType(), False),
])
_BATCH = "_batch"


class ChangeTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _commit(self, rows: DataFrame, batch: int, merged: int) -> None:
        path = f"{self.root}/batch={batch}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        log = read_or_empty(self.spark, f"{self.root}/_commits", CHANGE_LOG_SCHEMA)
        entry = self.spark.createDataFrame([(next_version(log), batch, merged, path)], CHANGE_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def _current(self) -> dict[int, str]:
        """Folder of every batch since the last merge, the merged one included: a number of rows that
        merging keeps small."""
        log = read_or_empty(self.spark, f"{self.root}/_commits", CHANGE_LOG_SCHEMA)
        rows = sorted(log.collect(), key=lambda r: r.version)
        start = max((r.batch for r in rows if r.merged), default=None)
        # A merged table covers its batch and all before; among attempts at one batch the last one counts.
        found = {r.batch: r.path for r in rows if start is None or r.batch > start}
        return found | {r.batch: r.path for r in rows if r.merged and r.batch == start}

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add a batch with at most one row per key. Batches have rising numbers."""
        kept = rows.select(*[F.col(f.name) for f in self.schema.fields])
        self._commit(kept.withColumn(_BATCH, F.lit(batch).cast("long")), batch, merged=0)

    def read(self) -> DataFrame:
        paths = list(self._current().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        changes = self.spark.read.schema(StructType([*self.schema.fields, StructField(_BATCH, LongType())])).parquet(*paths)
        return (keep_first(changes, self.keys, [F.col(_BATCH).desc()]) if len(paths) > 1 else changes).drop(_BATCH)

    def merge(self, least: int = 32) -> None:
        """Write the table as one batch if at least ``least`` batches came since the last time."""
        batches = self._current()
        if len(batches) > max(least, 1):
            newest = max(batches)
            self._commit(self.read().withColumn(_BATCH, F.lit(newest).cast("long")), newest, merged=1)
