"""Publishing the stored warehouse tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.plans.warehouse.models import DIMENSION_MODELS, FACT_MODELS
from emporium.sources.tables import TableStore

PUBLISH_REPORT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                                    StructField("rows_written", LongType(), False)])


def publish_to_database(spark: SparkSession, store: TableStore, url: str, user: str, password: str,
                        tables: Sequence[str] = DIMENSION_MODELS + FACT_MODELS,
                        options: Mapping[str, str] | None = None) -> DataFrame:
    """Replace each target table with the stored table of the same name. The credentials are
    passed to the JDBC writer only; nothing keeps them. Returns ``table_name, rows_written``."""
    report = []
    for name in tables:
        df = store.read(name)
        writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", name)
                  .option("user", user).option("password", password))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        report.append((name, store.current(name)["rows"]))
    return spark.createDataFrame(report, PUBLISH_REPORT_SCHEMA)
