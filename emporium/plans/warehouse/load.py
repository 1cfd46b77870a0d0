"""From extract files to the finished warehouse in one run."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.plans.warehouse.build import build_warehouse
from emporium.plans.warehouse.models import Warehouse
from emporium.sources.extracts import load_present_extracts
from emporium.sources.raw import StoredRawTables
from emporium.sources.schemas import RAW_TABLES
from emporium.sources.tables import TableStore

RAW_REPORT_SCHEMA = StructType([
    StructField("layer", StringType(), False),
    StructField("name", StringType(), False),
    StructField("rows", LongType(), False),
])
_log = logging.getLogger(__name__)


def load_and_build_warehouse(spark: SparkSession, manifest: Mapping[str, str], raw_store: TableStore,
                             warehouse_store: TableStore) -> DataFrame:
    """Load the extract files of ``manifest`` (raw table name to CSV or Parquet file) into stored raw
    tables, then build all sixteen models from those tables alone.

    A missing file is reported as a warning, and the raw table of an earlier run stays in use. If a raw
    table was never loaded, the job fails before it replaces any model. Returns ``layer, name, rows``
    for every raw table and model.
    """
    loaded = load_present_extracts(spark, manifest, raw_store)
    missing = [name for name in RAW_TABLES if loaded.get(name) is None]
    if missing:
        _log.warning("no extract file for %s: using the rows of the last load", ", ".join(missing))
    raw = StoredRawTables(raw_store)
    tables = spark.createDataFrame([("raw", name, raw.versions[name]["rows"]) for name in RAW_TABLES], RAW_REPORT_SCHEMA)
    models = build_warehouse(Warehouse(raw), warehouse_store)
    return tables.unionByName(models.select("layer", F.col("model").alias("name"), "rows"))
