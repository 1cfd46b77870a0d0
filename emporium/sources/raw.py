"""Reading the raw tables.

A raw table is one Parquet dataset per source table, ``<base>/<name>.parquet``, read with its
declared schema (columns bind by name). Reads are lazy: nothing is scanned until a query runs,
and Catalyst prunes the columns and pushes the filters of each query into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.timestamps import parse_lenient
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES, TIMESTAMP_COLUMNS
from emporium.sources.tables import TableStore


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class RawTables:
    """The nine raw tables under one folder, each read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.base, name)
        return self._frames[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_TABLES}

    @property
    def orders(self) -> DataFrame:
        return self["order_headers"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def geolocation(self) -> DataFrame:
        return self["geolocation"]

    @property
    def translation(self) -> DataFrame:
        return self["category_translation"]


class StoredRawTables(RawTables):
    """The nine raw tables as a store holds them at the moment this is made: a later load of new
    extracts does not change what is read here."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root)
        self.versions = store.snapshot()
        absent = [name for name in RAW_TABLES if name not in self.versions]
        if absent:
            raise FileNotFoundError(f"raw tables never loaded: {', '.join(absent)}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.versions[name]["path"])
        return self._frames[name]


def with_lenient_timestamps(df: DataFrame, name: str) -> DataFrame:
    """The profiler's view of a raw table: its timestamp text parsed, malformed values null."""
    cols = TIMESTAMP_COLUMNS.get(name, ())
    return df.select(*[parse_lenient(c).alias(c) if c in cols else F.col(c) for c in df.columns])
