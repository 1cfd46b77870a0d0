"""Loading, validation, stored builds and table replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.marts.refresh import MARTS, refresh_analytics_marts
from emporium.plans.profiling.report import profile_report
from emporium.plans.warehouse.build import StoredWarehouse, build_warehouse
from emporium.plans.warehouse.models import DIMENSION_MODELS, FACT_MODELS
from emporium.sources import extracts
from emporium.sources.raw import RawTables
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.sources.tables import TableStore
from tests.conftest import data_root, rows_of_spark


@pytest.fixture()
def odd():
    return os.path.join(data_root(), "odd")


def test_load_reports_missing_files_and_keeps_rows(spark, odd, tmp_path):
    manifest = {name: f"{odd}/{name}.parquet" for name in RAW_TABLES}
    manifest["extra_table"] = str(tmp_path / "absent.parquet")
    store = TableStore(spark, str(tmp_path / "raw"))
    schemas = dict(RAW_SCHEMAS, extra_table=RAW_SCHEMAS["sellers"])
    report = {r.table_name: r for r in extracts.load_raw_extracts(spark, manifest, store, schemas).collect()}
    assert report["extra_table"].status == "missing" and report["extra_table"].rows_loaded is None
    for name in RAW_TABLES:
        raw = spark.read.parquet(manifest[name])
        assert report[name].status == "loaded" and report[name].rows_loaded == raw.count()
        assert rows_of_spark(store.read(name)) == rows_of_spark(raw)
    again = {r.table_name: r.rows_loaded for r in extracts.load_raw_extracts(spark, manifest, store, schemas).collect()}
    assert again == {k: v.rows_loaded for k, v in report.items()}


def test_load_fails_when_no_file_exists(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "raw"))
    with pytest.raises(FileNotFoundError):
        extracts.load_raw_extracts(spark, {"sellers": str(tmp_path / "none.parquet")}, store)
    assert not store.has("sellers")


def test_csv_extract_binds_by_name_and_keeps_quotes(spark, tmp_path):
    # A made-up seller file: columns out of order, a quoted newline, a doubled quote, an empty cell.
    path = tmp_path / "sellers.csv"
    path.write_text('seller_state,seller_id,seller_city,seller_zip_code_prefix\n'
                    'SP,s1,"sao ""paulo""\nnorte",01001\n'
                    'RJ,s2,,20000\n')
    df = extracts.read_extract(spark, str(path), RAW_SCHEMAS["sellers"])
    rows = {r.seller_id: r for r in df.collect()}
    assert rows["s1"].seller_city == 'sao "paulo"\nnorte' and rows["s1"].seller_zip_code_prefix == 1001
    assert rows["s2"].seller_city is None and rows["s2"].seller_state == "RJ"


def test_validation_quarantines_first_broken_rule(spark, tmp_path):
    # Made-up orders: one good, one without a customer, one with an unknown status and a bad time.
    schema = RAW_SCHEMAS["order_headers"]
    rows = [("o1", "c1", "delivered", "2017-01-01 10:00:00", None, None, None, None),
            ("o2", None, "shipped", "2017-01-02 10:00:00", None, None, None, None),
            ("o3", "c3", "Delivered", "2017-13-01 10:00:00", None, None, None, None)]
    store = TableStore(spark, str(tmp_path / "validated"))
    report = extracts.validate_raw_extracts({"order_headers": spark.createDataFrame(rows, schema)}, store).collect()[0]
    assert (report.rows_read, report.rows_valid, report.rows_quarantined) == (3, 1, 2)
    rules = {r.rule for r in store.read("quarantine").collect()}
    assert rules == {"not_null:customer_id", "accepted_values:order_status"}
    assert [r.order_id for r in store.read("valid_order_headers").collect()] == ["o1"]


def test_validation_counts_add_up(spark, odd):
    for r in jobs.validate_raw_extracts(spark, odd).collect():
        assert r.rows_read == r.rows_valid + r.rows_quarantined


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.replace("x", spark.range(5))
    bad = spark.range(5).select(F.raise_error(F.lit("stop")).alias("id"))
    with pytest.raises(Exception):
        store.replace("x", bad)
    assert sorted(r.id for r in store.read("x").collect()) == [0, 1, 2, 3, 4]


def test_build_and_refresh_store_every_model(spark, odd, tmp_path):
    wh = jobs.warehouse(spark, odd)
    store = TableStore(spark, str(tmp_path / "wh"))
    report = {r.model: r for r in build_warehouse(wh, store).collect()}
    assert len(report) == 16
    for name in DIMENSION_MODELS + FACT_MODELS:
        assert report[name].materialized == "table"
        assert rows_of_spark(store.read(name)) == rows_of_spark(wh.model(name))
    again = {r.model: r.rows for r in build_warehouse(wh, store).collect()}
    assert again == {k: v.rows for k, v in report.items()}
    marts = TableStore(spark, str(tmp_path / "marts"))
    refreshed = {r.mart: r.rows for r in refresh_analytics_marts(StoredWarehouse(wh, store), marts).collect()}
    assert set(refreshed) == set(MARTS)
    # A category listed twice in the lookup doubles its products in the category mart, so only
    # the month and seller marts must agree on this data.
    totals = [marts.read(n).agg(F.sum("gmv")).collect()[0][0] for n in ("mart_growth", "mart_seller_perf")]
    assert round(totals[0], 2) == round(totals[1], 2)


def test_profile_report_has_every_section(spark, odd):
    raw = RawTables(spark, odd)
    sections = {r.section for r in profile_report(spark, raw.all()).select("section").distinct().collect()}
    assert sections == {"quality", "time", "orders", "keys", "payments", "reviews", "products", "places"}
