"""Address periods and daily order states on made-up orders."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

from emporium.plans.analytics.history import customer_address_history, open_orders_daily
from emporium.plans.marts.common import AnalysisWindow
from emporium.sources.tables import TableStore


def day(n, hour=0):
    return dt.datetime(2017, 3, n, hour)


def test_address_periods(spark):
    prefixes = [None, None, 5, 7, 7, 5, 5, 5]
    orders = [(f"o{k}", f"c{k}", day(1 + k // 2)) for k in range(len(prefixes))] + [("x", "c0", None), ("y", "c9", day(9)), ("z", None, day(1))]
    people = [(f"c{k}", "p", prefix, f"city {k}", "SP") for k, prefix in enumerate(prefixes)] + [("c9", None, 1, "a", "RJ")]
    many = [(f"m{k:04d}", f"d{k % 2}", day(10, k % 24)) for k in range(600)]
    people += [("d0", "busy", 1, "a", "SP"), ("d1", "busy", 2, "b", "SP")]
    found = customer_address_history(
        spark.createDataFrame(orders + many, "order_id string, customer_id string, purchased_at timestamp_ntz"),
        spark.createDataFrame(people, "customer_id string, customer_unique_id string, customer_zip_code_prefix long, "
                                      "customer_city string, customer_state string")).collect()
    assert sorted(tuple(r)[1:] for r in found if r.customer_unique_id == "p") == [
        (1, None, "city 0", "SP", day(1), day(2), 2), (2, 5, "city 2", "SP", day(2), day(2), 1),
        (3, 7, "city 3", "SP", day(2), day(3), 2), (4, 5, "city 5", "SP", day(3), None, 3)]
    busy = sorted((r for r in found if r.customer_unique_id == "busy"), key=lambda r: r.period)
    assert [r.period for r in busy] == list(range(1, 25)) and sum(r.orders for r in busy) == 600
    assert {r.customer_unique_id for r in found} == {"p", "busy"}


def test_orders_leave_their_states_on_the_day_of_delivery(spark):
    columns = ("order_id string, order_status string, purchased_at timestamp_ntz, delivered_to_carrier_at timestamp_ntz, "
               "delivered_to_customer_at timestamp_ntz, estimated_delivery_at timestamp_ntz")
    orders = [("a", "delivered", day(1, 5), day(2), day(4), day(3)), ("b", "shipped", dt.datetime(2016, 1, 1), day(5, 1), None, None),
              ("c", "delivered", day(2), day(2), None, day(2)), ("d", "canceled", day(1), None, None, None),
              ("e", "delivered", day(3), day(4), day(3, 9), day(1)), ("f", "created", None, None, None, None)]
    found = open_orders_daily(spark, spark.createDataFrame(orders, columns), AnalysisWindow(day(1).date(), day(6).date()))
    assert [tuple(r)[1:] for r in found.orderBy("date").collect()] == [(2, 0, 0), (2, 1, 0), (2, 1, 1), (1, 0, 0), (1, 1, 0), (1, 1, 0)]


def test_csv_export_replaces_the_last_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(1, ' a "b", c ', None), (2, "é\nü", 0.1)]
    schema = "k long, text string, x double"
    store.publish_csv("export", spark.createDataFrame([(9, "old", 1.0)], schema))
    folder = store.publish_csv("export", spark.createDataFrame(rows, schema).coalesce(1))
    file, = Path(folder).glob("*.csv")
    assert list(csv.reader(file.open(newline=""))) == [["k", "text", "x"], ["1", ' a "b", c ', ""], ["2", "é\nü", "0.1"]]
    assert store.current("export")["rows"] == 2 and (Path(folder) / "_SUCCESS").exists()
    assert sorted(p.name for p in Path(folder).parent.iterdir())[-1] == Path(folder).name
