"""Loading raw extract files into raw tables, and validating raw rows.

A manifest maps each raw table to its file. Parquet files are read with the declared schema;
CSV files (header row, quoted fields with doubled quotes, empty cells null) are read as text and
cast to the declared types by column name, since a schema on a CSV read binds by position.

Spark can cut a CSV file into parts for many tasks only if no quoted cell holds a line break. This
is tested first, in parallel, and only files with such cells are read by one task each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.functions.timestamps import parse_lenient
from emporium.plans.quality.checks import union_all
from emporium.plans.quality.suite import ORDER_STATUSES
from emporium.sources.schemas import RAW_SCHEMAS, TIMESTAMP_COLUMNS
from emporium.sources.tables import TableStore

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows_loaded", LongType(), True),
])

# Columns a raw row must have, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_id", "customer_id", "order_status"),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "customers": ("customer_id", "customer_unique_id"),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "geolocation": (),
    "category_translation": ("product_category_name",),
}


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted cell of a CSV file or folder spans lines.

    The first line of such a cell opens a quote that it doesn't close, so it holds an odd number of
    quotes; a doubled quote inside a cell adds two. Without such a cell every line holds an even number.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    # Most lines hold no quote at all, which is quicker to see than to count.
    return not spark.read.text(path).where(F.contains("value", F.lit('"')) & (quotes % 2 == 1)).isEmpty()


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one extract file with its declared schema, binding columns by name. Empty CSV cells,
    quoted or not, become null."""
    if path.lower().rstrip("/").endswith(".csv"):
        text = spark.read.csv(path, header=True, escape='"', multiLine=has_quoted_breaks(spark, path), inferSchema=False)
        return text.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def load_present_extracts(spark: SparkSession, manifest: Mapping[str, str], store: TableStore,
                          schemas: Mapping[str, StructType] = RAW_SCHEMAS) -> dict[str, int | None]:
    """Load each present file of ``manifest`` into the raw table of that name, replacing it. Returns
    the rows loaded per manifest entry, null for a missing file."""
    present = {name for name, path in manifest.items() if exists(spark, path)}
    return {name: store.replace(name, read_extract(spark, path, schemas[name])) if name in present else None
            for name, path in manifest.items()}


def load_raw_extracts(spark: SparkSession, manifest: Mapping[str, str], store: TableStore,
                      schemas: Mapping[str, StructType] = RAW_SCHEMAS) -> DataFrame:
    """Load the present files of ``manifest`` into raw tables.

    Returns one row per manifest entry: ``table_name, status ('loaded' or 'missing'),
    rows_loaded``. Fails, writing nothing, when no file is present.
    """
    loaded = load_present_extracts(spark, manifest, store, schemas)
    if all(rows is None for rows in loaded.values()):
        raise FileNotFoundError("none of the extract files in the manifest exists")
    report = [(name, "missing" if rows is None else "loaded", rows) for name, rows in loaded.items()]
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def first_broken_rule(name: str, df: DataFrame) -> "F.Column":
    """The name of the first raw-layer rule a row breaks, or null for a valid row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_COLUMNS.get(name, ())]
    if "order_status" in df.columns and name == "order_headers":
        checks.append(F.when(~F.col("order_status").isin(*ORDER_STATUSES), F.lit("accepted_values:order_status")))
    for c in TIMESTAMP_COLUMNS.get(name, ()):
        checks.append(F.when(F.col(c).isNotNull() & parse_lenient(c).isNull(), F.lit(f"timestamp_format:{c}")))
    return F.coalesce(*checks, F.lit(None).cast("string")) if checks else F.lit(None).cast("string")


def classify_rows(name: str, df: DataFrame) -> DataFrame:
    """The raw rows with ``broken_rule``: null for valid rows, else the first rule broken."""
    return df.withColumn("broken_rule", first_broken_rule(name, df))


def validate_raw_extracts(tables: Mapping[str, DataFrame], store: TableStore | None = None) -> DataFrame:
    """Check every raw row; store valid rows per table and bad rows in one quarantine table.

    Returns ``table_name, rows_read, rows_valid, rows_quarantined`` per table. Bad rows never
    stop the run. Without a store, only the counts are computed.
    """
    reports, quarantined = [], []
    for name, df in tables.items():
        checked = classify_rows(name, df)
        if store is not None:
            store.replace(f"valid_{name}", checked.where(F.col("broken_rule").isNull()).drop("broken_rule"))
        bad = checked.where(F.col("broken_rule").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("broken_rule").alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"))
        quarantined.append(bad)
        reports.append(checked.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("broken_rule").isNull()).alias("rows_valid"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_valid",
                 (F.col("rows_read") - F.col("rows_valid")).alias("rows_quarantined")))
    if store is not None:
        store.replace("quarantine", union_all(quarantined))
    return union_all(reports)
