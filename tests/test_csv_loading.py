"""Loading made-up CSV files and building the warehouse from the stored raw tables."""

from __future__ import annotations

import pytest

from emporium import jobs
from emporium.plans.warehouse.load import load_and_build_warehouse
from emporium.sources.extracts import has_quoted_breaks, read_extract
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.sources.tables import TableStore


def test_large_plain_csv_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    rows = "".join(f's{k},{k},"city, ""{k}""",SP\n' for k in range(60_000))
    path.write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\n" + rows)
    assert not has_quoted_breaks(spark, str(path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        df = read_extract(spark, str(path), RAW_SCHEMAS["sellers"])
        assert df.rdd.getNumPartitions() > 4
        assert df.count() == 60_000 and df.where("seller_city = concat('city, \"', seller_zip_code_prefix, '\"')").count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("cell", ['"a\nb"', '"""\n"""', '"a\r\nb, ""c"""'])
def test_quoted_line_breaks_are_kept(spark, tmp_path, cell):
    path = tmp_path / "sellers.csv"
    path.write_bytes(f'seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1,{cell}," SP "\ns2,,"",\n'.encode())
    assert has_quoted_breaks(spark, str(path))
    found = {r[0]: tuple(r)[1:] for r in read_extract(spark, str(path), RAW_SCHEMAS["sellers"]).collect()}
    assert found == {"s1": (1, cell[1:-1].replace('""', '"'), " SP "), "s2": (None, None, None)}


def extract(folder, name, rows):
    columns = RAW_SCHEMAS[name].fieldNames()
    lines = [",".join(row.get(c, "") for c in columns) for row in rows]
    (folder / f"{name}.csv").write_text("\n".join([",".join(columns), *lines]) + "\n")


def test_missing_files_keep_the_earlier_rows(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    manifest = {name: str(folder / f"{name}.csv") for name in RAW_TABLES}
    raw, models = TableStore(spark, str(tmp_path / "raw")), TableStore(spark, str(tmp_path / "models"))
    order = {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": "2017-02-01 10:00:00"}
    extract(folder, "order_headers", [order])
    with pytest.raises(FileNotFoundError, match="sellers"):
        load_and_build_warehouse(spark, manifest, raw, models)
    assert models.snapshot() == {}
    for name in RAW_TABLES:
        if name != "order_headers":
            extract(folder, name, [])
    extract(folder, "order_items", [{"order_id": "o1", "order_item_id": "1", "price": "2.5", "freight_value": "1"}] * 2)
    report = {r["name"]: (r["layer"], r["rows"]) for r in load_and_build_warehouse(spark, manifest, raw, models).collect()}
    assert len(report) == 25 and report["order_items"] == ("raw", 2) and report["fct_orders"] == ("fact", 1)
    # A second delivery holds new orders only.
    extract(folder, "order_headers", [order, order | {"order_id": "o2"}])
    later = {"order_headers": manifest["order_headers"]}
    report = {r["name"]: r["rows"] for r in load_and_build_warehouse(spark, later, raw, models).collect()}
    assert report["order_items"] == 2 and report["fct_orders"] == 2
    assert {r["order_id"]: r["order_value"] for r in models.read("fct_orders").collect()} == {"o1": 5.0, "o2": 0.0}


def test_a_folder_may_mix_csv_and_parquet(spark, tmp_path, sf_small):
    for name in RAW_TABLES:
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if name == "customers":
            table.write.option("header", True).csv(f"{tmp_path}/{name}.csv")
        else:
            table.write.parquet(f"{tmp_path}/{name}.parquet")
    report = {r["name"]: r["rows"] for r in jobs.load_and_build_warehouse(spark, str(tmp_path)).collect()}
    assert report["fct_orders"] == report["order_headers"] and report["customers"] == report["stg_customers"]
