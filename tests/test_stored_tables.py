"""Stored tables and streams keep their rows when reads fail, clocks go back or tables have many files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from emporium import jobs
from emporium.sources.keyed import KeyedTable
from emporium.sources.tables import TableStore


def keep_new(old, new):
    return old.join(new.select("k"), "k", "left_anti").unionByName(new)


def test_newest_write_wins_over_a_later_clock(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    entry = store.current("t")
    # A commit as a machine with a fast clock would have named it.
    log = spark.createDataFrame([("t", "99999999999999999990-x", entry["path"], 3)], spark.read.parquet(store.commit_log).schema)
    log.write.mode("append").parquet(store.commit_log)
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5


def test_rows_are_counted_without_reading_them_back(spark, tmp_path, monkeypatch):
    store, reader, paths = TableStore(spark, str(tmp_path)), type(spark.read), []
    read = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *p, **options: paths.extend(p) or read(self, *p, **options))
    numbers = spark.range(7).withColumn("part", F.col("id") % 2)
    nothing = spark.createDataFrame([], "id long")
    assert store.replace("t", numbers.unionByName(numbers), ["part"]) == 14
    assert store.replace("t", numbers.repartition(5).where("id = 3")) == 1
    assert store.replace("t", nothing) == 0 and store.replace("t", numbers.where("id < 0").join(nothing, "id")) == 0
    assert set(paths) == {store.commit_log}
    assert store.read("t").count() == 0


def test_upsert_stops_when_stored_rows_cannot_be_read(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], schema, buckets=2)
    table.upsert(spark.createDataFrame([(k, "old") for k in range(6)], schema), keep_new)
    before = rows_of_spark(table.read())
    intact = {part: part.read_bytes() for part in Path(table.commit_log).glob("part-*")}
    for part in intact:
        part.write_bytes(b"damaged for this test")
    for crc in Path(table.commit_log).glob(".part-*"):
        crc.rename(crc.with_name("_" + crc.name))
    with pytest.raises(Exception):
        table.upsert(spark.createDataFrame([(1, "new")], schema), keep_new)
    for part, data in intact.items():
        part.write_bytes(data)
    assert len(before) == 6 and rows_of_spark(table.read()) == before


@pytest.mark.parametrize("job", ["stream_daily_sales", "stream_latest_reviews", "stream_late_delivery_alerts", "upsert_fct_orders"])
def test_streams_read_tables_of_many_files(spark, sf_small, tmp_path, job):
    for name in ("order_headers", "order_items", "order_reviews", "customers"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    run = getattr(jobs, job)
    found = rows_of_spark(run(spark, str(tmp_path)))
    assert found and found == rows_of_spark(run(spark, sf_small))


def test_streams_fail_without_their_table(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_latest_reviews(spark, str(tmp_path))


def test_marts_follow_replaced_raw_tables(spark, sf_small, tmp_path):
    raw = tmp_path / "raw"
    shutil.copytree(sf_small, raw, ignore=lambda _, names: [n for n in names if n.startswith(("documents", "pages", "embeddings", "events", "lineitem"))])
    raw.chmod(0o755)  # the test tables may be read-only
    jobs.refresh_analytics_marts(spark, str(raw))
    orders = spark.read.parquet(f"{sf_small}/order_headers.parquet")
    (raw / "order_headers.parquet").rename(raw / "old_orders")
    orders.limit(100).write.parquet(str(raw / "order_headers.parquet"))
    jobs.refresh_analytics_marts(spark, str(raw))
    stored = TableStore(spark, jobs._area(spark, str(raw), "marts")).read("mart_growth")
    assert rows_of_spark(stored) == rows_of_spark(jobs.mart_growth(spark, str(raw)))
