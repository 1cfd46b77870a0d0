"""Stored tables that are replaced whole and never seen half written.

Each write of a table goes to a fresh version folder. Only after Spark has committed every file
of it is one row appended to the store's commit log; a reader takes the newest committed
version. A job stopped midway leaves at most an uncommitted folder that no reader looks at, and
a re-run writes the same content as a new version. Folders of older versions are left in place
for readers that still hold them.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("version", StringType(), False),
    StructField("path", StringType(), False),
    StructField("rows", LongType(), False),
])

# Blanks at either end of a text stay, and quotes inside one are doubled.
CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows if nothing was written there yet. Any other
    failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def next_version(log: DataFrame) -> str:
    """A version that sorts after all those in ``log``, whatever the machine's clock says."""
    newest = log.agg(F.max("version")).first()[0]
    number = int(newest.split("-")[0]) + 1 if newest else 1
    return f"{number:020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    # Appends to one commit log are serialized: Spark's file committer does not allow two jobs
    # to write into the same folder at once.
    _commit_lock = threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, self.commit_log, COMMIT_SCHEMA)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the new version of table ``name``; returns its row count, which the writing
        tasks keep, so that nothing is read back."""
        version = next_version(self._log().where(F.col("table_name") == name))
        path = f"{self.root}/{name}/version={version}"
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = seen.get["rows"]
        self._commit(name, version, path, rows)
        return rows

    def _commit(self, name: str, version: str, path: str, rows: int) -> None:
        entry = self.spark.createDataFrame([(name, version, path, rows)], COMMIT_SCHEMA)
        with self._commit_lock:
            entry.coalesce(1).write.mode("append").parquet(self.commit_log)

    def publish_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` for other tools as the new version of ``name``: a folder of CSV files, each with a
        header, nulls as empty cells. Returns the folder. Tools without access to the commit log take
        the last folder ``<name>/version=...`` by name that holds a ``_SUCCESS`` file."""
        version = next_version(self._log().where(F.col("table_name") == name))
        path = f"{self.root}/{name}/version={version}"
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.options(**CSV_FORMAT).csv(path)
        self._commit(name, version, path, seen.get["rows"])
        return path

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """The newest published CSV version of ``name``, whose texts may hold line breaks: one task per file."""
        return self.spark.read.schema(schema).options(**CSV_FORMAT, multiLine="true").csv(self._existing(name)["path"])

    def current(self, name: str) -> dict | None:
        """The newest committed version of ``name``: its version, path and rows, or None."""
        latest = self._log().where(F.col("table_name") == name).orderBy(F.col("version").desc()).limit(1).collect()
        return latest[0].asDict() if latest else None

    def snapshot(self) -> dict[str, dict]:
        """The newest committed version of every table, read from the log in one pass (one row
        per table)."""
        latest = self._log().groupBy("table_name").agg(F.max(F.struct("version", "path", "rows")).alias("v"))
        return {r.table_name: {"table_name": r.table_name, **r.v.asDict()} for r in latest.collect()}

    def _existing(self, name: str) -> dict:
        entry = self.current(name)
        if entry is None:
            raise KeyError(f"no committed version of table {name} under {self.root}")
        return entry

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._existing(name)["path"])

    def has(self, name: str) -> bool:
        return self.current(name) is not None
