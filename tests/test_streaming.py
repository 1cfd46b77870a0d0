"""Streams over arriving files: the final tables equal the batch results, also when the stream is
stopped after some files and restarted after more have arrived."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.sources.changes import ChangeTable
from emporium.sources.keyed import KeyedTable
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.tables import TableStore
from emporium.streaming import jobs as streams
from tests.conftest import data_root, rows_of_spark


def _split(spark, data_dir: str, table: str, folder: str, parts: int) -> list[str]:
    """Write the raw table as ``parts`` files in file order, one file per sub-folder, so that a
    test can hand them to a stream a few at a time."""
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    numbered = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/staging/{table}-{p:03d}"
        numbered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], landing: str, name: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{name}-{os.path.basename(p)}.parquet"))


@pytest.fixture()
def data_dir():
    return os.path.join(data_root(), "odd")


def test_daily_sales_equals_batch_after_restart(spark, data_dir, tmp_path):
    parts = _split(spark, data_dir, "order_headers", str(tmp_path), 4)
    landing = str(tmp_path / "landing")
    items = spark.read.schema(RAW_SCHEMAS["order_items"]).parquet(f"{data_dir}/order_items.parquet")
    store = TableStore(spark, str(tmp_path / "tables"))
    _arrive(parts[:2], landing, "order_headers")
    streams.stream_daily_sales(spark, landing, items, store, str(tmp_path / "cp"), files_per_batch=1)
    _arrive(parts[2:], landing, "order_headers")
    got = streams.stream_daily_sales(spark, landing, items, store, str(tmp_path / "cp"), files_per_batch=1)
    fo = jobs.fct_orders(spark, data_dir)
    sale = ~F.col("order_status").isin("canceled", "unavailable")
    want = fo.groupBy("order_date").agg(
        F.count("*").alias("orders"), F.count_if(sale).alias("sales"),
        F.coalesce(F.sum(F.when(sale, F.col("order_value").cast("decimal(18,2)"))), F.lit(0)).cast("double").alias("gmv"))
    assert rows_of_spark(got) == rows_of_spark(want.where(F.col("order_date").isNotNull()))


def test_latest_reviews_equal_staged_reviews(spark, data_dir, tmp_path):
    parts = _split(spark, data_dir, "order_reviews", str(tmp_path), 3)
    landing = str(tmp_path / "landing")
    table = KeyedTable(spark, str(tmp_path / "reviews"), ["review_id"], streams.REVIEW_TABLE_SCHEMA, buckets=8)
    _arrive(parts[:1], landing, "order_reviews")
    streams.stream_latest_reviews(spark, landing, table, str(tmp_path / "cp"), files_per_batch=1)
    _arrive(parts[1:], landing, "order_reviews")
    got = streams.stream_latest_reviews(spark, landing, table, str(tmp_path / "cp"), files_per_batch=1)
    assert rows_of_spark(got) == rows_of_spark(jobs.fct_reviews(spark, data_dir))


def test_late_alerts_once_each(spark, data_dir, tmp_path):
    parts = _split(spark, data_dir, "order_headers", str(tmp_path), 3)
    landing = str(tmp_path / "landing")
    _arrive(parts[:2], landing, "order_headers")
    streams.stream_late_delivery_alerts(spark, landing, str(tmp_path / "alerts"), str(tmp_path / "cp"), 1)
    _arrive(parts[2:], landing, "order_headers")
    got = streams.stream_late_delivery_alerts(spark, landing, str(tmp_path / "alerts"), str(tmp_path / "cp"), 1)
    want = jobs.fct_orders(spark, data_dir).where("is_late").select(
        "order_id", "customer_id", "delivered_to_customer_at", "estimated_delivery_at", "days_late")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_incremental_fact_equals_full_rebuild(spark, data_dir, tmp_path):
    order_parts = _split(spark, data_dir, "order_headers", str(tmp_path), 3)
    item_parts = _split(spark, data_dir, "order_items", str(tmp_path), 4)
    landing = str(tmp_path / "landing")
    customers = spark.read.schema(RAW_SCHEMAS["customers"]).parquet(f"{data_dir}/customers.parquet")
    fact = ChangeTable(spark, str(tmp_path / "fact"), ["order_id"], streams.FACT_SCHEMA)

    def run():
        return streams.upsert_fct_orders(spark, f"{landing}::order_headers-*", f"{landing}::order_items-*", customers, fact,
                                         str(tmp_path / "cp"), 1)

    # Some items arrive before their orders, and others after.
    _arrive(order_parts[:1], landing, "order_headers")
    _arrive(item_parts[:3], landing, "order_items")
    run()
    _arrive(order_parts[1:], landing, "order_headers")
    _arrive(item_parts[3:], landing, "order_items")
    want = rows_of_spark(jobs.fct_orders(spark, data_dir).select(*streams.FACT_SCHEMA.names))
    assert rows_of_spark(run()) == want
    fact.merge(1)
    assert len(fact._current()) == 1 and rows_of_spark(fact.read()) == want
    assert rows_of_spark(run()) == want


def test_a_batch_of_the_fact_writes_only_the_orders_it_touches(spark, tmp_path):
    # Made-up rows: three orders first, then one more item of the second.
    (tmp_path / "orders").mkdir()
    orders = [(f"o{k}", "c", "delivered", "2017-02-01 10:00:00", None, None, None, None) for k in range(3)]
    items = [(f"o{k}", 1, "p", "s", None, 1.1, 0.2) for k in range(3)]
    spark.createDataFrame(orders, RAW_SCHEMAS["order_headers"]).write.parquet(str(tmp_path / "orders/a"))
    spark.createDataFrame(items, RAW_SCHEMAS["order_items"]).write.parquet(str(tmp_path / "items/a"))
    customers = spark.createDataFrame([("c", "person", 1, "x", "SP")], RAW_SCHEMAS["customers"])
    fact = ChangeTable(spark, str(tmp_path / "fact"), ["order_id"], streams.FACT_SCHEMA)
    paths = (f"{tmp_path}/orders/*", f"{tmp_path}/items/*", customers, fact, str(tmp_path / "cp"))
    streams.upsert_fct_orders(spark, *paths)
    spark.createDataFrame([("o1", 2, "p", "s", None, 2.2, 0.1)], RAW_SCHEMAS["order_items"]).write.parquet(str(tmp_path / "items/b"))
    found = {r.order_id: (r.order_value, r.freight_value, r.item_count) for r in streams.upsert_fct_orders(spark, *paths).collect()}
    assert found == {"o0": (1.1, 0.2, 1), "o1": (3.3, 0.3, 2), "o2": (1.1, 0.2, 1)}
    last = max(fact._current().items())[1]
    assert [r.order_id for r in spark.read.parquet(last).collect()] == ["o1"]


def test_a_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), ["k"], spark.createDataFrame([], "k long, v string").schema)
    assert table.read().count() == 0
    for batch, value in ((0, "a"), (1, "half"), (1, "b")):
        table.append(spark.createDataFrame([(k, value) for k in range(batch, 3)], table.schema), batch)
    assert rows_of_spark(table.read()) == [(0, "a"), (1, "b"), (2, "b")]
