"""Hand-built raw tables with the awkward cases the models must get right.

All ids, times and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.plans.marts import delivery, growth, sellers
from emporium.plans.quality.suite import run_quality_suite
from emporium.plans.warehouse.build import build_warehouse
from emporium.plans.warehouse.dimensions import dim_dates
from emporium.plans.warehouse.models import DIMENSION_MODELS, FACT_MODELS, STAGING_MODELS, Warehouse
from emporium.sources.raw import RawTables
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.tables import TableStore
from tests.conftest import rows_of_spark

T = dt.datetime


def _ts(x):
    return None if x is None else x.strftime("%Y-%m-%d %H:%M:%S")


ORDERS = [
    # order, customer, status, purchase, delivered, estimate
    ("o1", "c1", "delivered", T(2017, 3, 1, 10), T(2017, 3, 10, 16), T(2017, 3, 10, 10)),  # 6 hours late
    ("o2", "c2", "delivered", T(2017, 1, 5, 9), T(2017, 1, 8, 12), T(2017, 1, 10, 0)),    # 36 hours early
    ("o3", "c4", "delivered", T(2017, 2, 1, 23), T(2017, 2, 2, 1), T(2017, 2, 2, 1)),     # exactly on time
    ("o4", "c5", "canceled", T(2017, 2, 3, 8), None, T(2017, 2, 20, 0)),                 # no items, no delivery
    ("o5", "c6", "delivered", T(2016, 5, 1, 8), T(2016, 5, 9, 8), T(2016, 5, 20, 0)),     # before the calendar
    ("o6", "c7", "shipped", T(2017, 6, 1, 18), None, T(2017, 6, 20, 0)),
    ("o7", "c8", "shipped", T(2017, 6, 1, 9), None, T(2017, 6, 20, 0)),
]
CUSTOMERS = [
    # customer, person, zip, city, state
    ("c1", "u1", 1001, "alpha", "AA"), ("c2", "u1", 1002, "beta", "BB"), ("c3", "u1", 1003, "gamma", "CC"),
    ("c4", "u2", 1004, "delta", "DD"), ("c5", "u3", 1005, "eps", "EE"), ("c6", "u4", 1006, "zeta", "FF"),
    ("c7", "u5", 1007, "eta", "GG"), ("c8", "u5", 1008, "theta", "HH"), ("c9", "u6", 1009, "iota", "II"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", T(2017, 3, 2), 0.10, 1.0), ("o1", 2, "p2", "s1", T(2017, 3, 2), 0.20, 2.0),
    ("o2", 1, "p3", "s2", T(2017, 1, 6), 40.0, 7.77), ("o3", 1, "p4", "s2", T(2017, 2, 2), 32.0, 1.0),
    ("o5", 1, "p5", "s3", T(2016, 5, 2), 0.0, 5.0), ("o6", 1, "p6", "s3", T(2017, 6, 2), -1.0, 5.0),
]
REVIEWS = [
    # review, order, score, created, answered
    ("r1", "o1", 5, T(2017, 3, 11), T(2017, 3, 12)), ("r1", "o1", 4, T(2017, 3, 11), T(2017, 3, 13)),
    ("r2", "o2", 3, T(2017, 1, 9), T(2017, 1, 10)), ("r2", "o2", 1, T(2017, 1, 9), None),
]
PAYMENTS = [("o1", 1, "credit_card", 1, 10.0), ("o1", 2, "voucher", 1, 0.0), ("o2", 1, "boleto", 1, -1.0),
            ("o3", 1, "cash", 1, None)]
PRODUCTS = [("p1", "cat_a"), ("p2", "pc_gamer"), ("p3", "cat_none"), ("p4", None), ("p5", "cat_a"), ("p6", "cat_a")]
TRANSLATION = [("cat_a", "Category A"), ("pc_gamer", "Gamer Lookup")]
GEO = [(1001, -10.0, -50.0, "a", "S"), (1001, -10.0, -50.0, "a", "S"), (1001, -10.0, -50.0, "a", "S"),
       (1001, -20.0, -50.0, "b", "S"), (1001, 40.0, -50.0, "c", "S"), (2000, -34.0, -74.0, "x", "T"),
       (2000, 6.0, -34.0, "y", "T")]
SELLERS = [("s1", 1001, "c", "S"), ("s2", 3000, "d", "T"), ("s3", 2000, "e", "T")]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    tables = {
        "order_headers": [(o, c, s, _ts(p), _ts(p), None, _ts(d), _ts(e)) for o, c, s, p, d, e in ORDERS],
        "customers": CUSTOMERS,
        "order_items": [(o, n, p, s, _ts(t), pr, fr) for o, n, p, s, t, pr, fr in ITEMS],
        "order_reviews": [(r, o, sc, None, None, _ts(c), _ts(a)) for r, o, sc, c, a in REVIEWS],
        "order_payments": PAYMENTS,
        "products": [(p, c, None, None, None, None if c is None else 100.0, 1.0, 2.0, 3.0) for p, c in PRODUCTS],
        "category_translation": TRANSLATION,
        "geolocation": GEO,
        "sellers": SELLERS,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return Warehouse(RawTables(spark, str(folder)))


def test_order_fact_day_counts_and_lateness(wh):
    rows = {r.order_id: r for r in wh.fct_orders.collect()}
    assert (rows["o1"].days_late, rows["o1"].is_late) == (0, True)
    assert (rows["o2"].days_late, rows["o2"].is_late) == (-1, False)
    assert (rows["o3"].days_to_deliver, rows["o3"].days_late, rows["o3"].is_late) == (0, 0, False)
    o4 = rows["o4"]
    assert (o4.days_to_deliver, o4.days_late, o4.is_late) == (None, None, None)
    assert (o4.order_value, o4.freight_value, o4.item_count) == (0.0, 0.0, 0)
    assert (rows["o1"].order_value, rows["o1"].item_count) == (0.3, 2)
    assert "o5" in rows and len(rows) == len(ORDERS)
    assert rows["o1"].customer_unique_id == rows["o2"].customer_unique_id == "u1"


def test_customer_dimension_keeps_earliest_record(wh):
    rows = {r.customer_unique_id: r for r in wh.dim_customers.collect()}
    assert rows["u1"].customer_id == "c2" and rows["u1"].first_order_date == dt.date(2017, 1, 5)
    # Both records first ordered on the same day (18:00 and 09:00), so the smaller customer id wins.
    assert rows["u5"].customer_id == "c7"
    assert rows["u6"].first_order_date is None


def test_reviews_keep_unanswered_row(wh):
    rows = {r.review_id: r for r in wh.fct_reviews.collect()}
    assert rows["r1"].review_score == 4 and rows["r2"].review_score == 1 and rows["r2"].review_answered_at is None


def test_payments_keep_zero_and_drop_negative_and_null(wh):
    assert sorted(r.payment_value for r in wh.stg_payments.collect()) == [0.0, 10.0]


def test_freight_ratio_rounding(wh):
    ratios = {r.order_id: r.freight_ratio for r in wh.fct_order_items.collect()}
    assert float(ratios["o2"]) == 0.1943 and float(ratios["o3"]) == 0.0313
    assert ratios["o5"] is None and ratios["o6"] is None


def test_product_categories(wh):
    rows = {r.product_id: r for r in wh.stg_products.collect()}
    assert rows["p1"].product_category_name_en == "Category A"
    assert rows["p2"].product_category_name_en == "Gamer Lookup"
    assert rows["p3"].product_category_name_en == "unknown"
    assert (rows["p4"].product_category_name, rows["p4"].product_category_name_en) == ("unknown", "unknown")
    assert rows["p4"].product_weight_g == 0.0


def test_zip_medians_and_sellers(wh):
    geo = {r.zip_code_prefix: r for r in wh.stg_geolocation.collect()}
    assert geo[1001].lat == -15.0 and geo[1001].city == "b"
    assert geo[2000].lat == -14.0 and geo[2000].lng == -54.0
    sellers = {r.seller_id: r for r in wh.dim_sellers.collect()}
    assert sellers["s2"].seller_lat is None and sellers["s1"].seller_lat == -15.0


def test_calendar(spark):
    days = dim_dates(spark, dt.date(2017, 1, 1), dt.date(2018, 8, 31)).orderBy("date").collect()
    assert len(days) == 608 and sum(d.is_weekend for d in days) == 173
    first = days[0]
    assert (first.day_of_week, first.month_name, first.day_name) == (0, "January  ", "Sunday   ")


def test_suite_reports_failures_without_stopping(wh):
    tables = dict(wh.raw.all())
    for name in ("stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_customers", "stg_sellers",
                 "stg_products", "stg_geolocation", "dim_dates", "dim_customers", "dim_sellers", "dim_products",
                 "fct_orders", "fct_order_items", "fct_payments", "fct_reviews"):
        tables[name] = wh.model(name)
    rows = {(r.table_name, r.column_name, r.rule): r for r in run_quality_suite(tables).collect()}
    assert len(rows) == 96
    assert rows[("order_payments", "order_id", "not_null")].passed
    assert not rows[("dim_customers", "first_order_date", "not_null")].passed
    assert rows[("order_reviews", "order_id", "not_null")].failures == 0
    assert rows[("stg_payments", "payment_type", "accepted_values")].passed
    assert rows[("fct_reviews", "review_id", "unique")].passed
    assert rows[("stg_geolocation", "zip_code_prefix", "unique")].failures == 0


def test_suite_counts_each_kind_of_failure(spark):
    # Made-up keys: a, a, a, null, null and scores 1, 9, 9, null.
    keys = spark.createDataFrame([("a", 1), ("a", 9), ("a", 9), (None, None), (None, 5)], "k string, s long")
    rules = {"t": {"not_null": ("k",), "unique": ("k",), "accepted": {"s": (1, 2, 3, 4, 5)}}}
    rows = {(r.column_name, r.rule): r.failures for r in run_quality_suite({"t": keys}, rules).collect()}
    assert rows == {("k", "not_null"): 2, ("k", "unique"): 1, ("s", "accepted_values"): 1}


def test_growth_reads_orders_once(spark, wh):
    months = growth.mart_growth(spark, wh.order_metrics)
    assert months._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3  # the months, orders and items
    found = {r.year_month: (r.sales, r.gmv, r.gmv_change_pct) for r in months.collect()}
    assert found["2017-01"] == (1, 40.0, None) and found["2017-02"] == (1, 32.0, -20.0) and found["2017-05"] == (0, 0.0, None)


def test_freight_keeps_orders_without_state_or_delivery(wh):
    customers = wh.stg_customers.where("customer_id <> 'c1'").withColumn("customer_state", F.expr("if(customer_id = 'c4', 'BB', customer_state)"))
    found = {r.customer_state: r for r in delivery.mart_freight_by_region(wh.order_metrics, customers).collect()}
    assert (found[None].orders, found[None].freight, found[None].median_days_to_deliver, found[None].late_pct) == (1, 3.0, 9.0, 100.0)
    assert (found["BB"].orders, found["BB"].gmv, found["BB"].median_days_to_deliver) == (2, 72.0, 1.5)
    assert (found["GG"].orders, found["GG"].median_days_to_deliver, found["GG"].late_pct) == (1, None, None)


def test_build_counts_every_model(spark, wh, tmp_path):
    odd = Warehouse(wh.raw)
    odd.stg_order_items, odd.stg_customers = wh.stg_order_items.unionByName(wh.stg_order_items), wh.stg_customers.unionByName(wh.stg_customers)
    store = TableStore(spark, str(tmp_path))
    report = {r.model: r.rows for r in build_warehouse(odd, store).collect()}
    assert report == {name: odd.model(name).count() for name in STAGING_MODELS + DIMENSION_MODELS + FACT_MODELS}
    assert rows_of_spark(store.read("dim_sellers")) == rows_of_spark(odd.dim_sellers)
    assert rows_of_spark(spark.table("stg_geolocation")) == rows_of_spark(odd.stg_geolocation)


def test_suite_reads_values_again_only_if_some_are_not_accepted(spark):
    # Made-up scores: all of the first table's are accepted; the second has 7 and 9 besides.
    good, bad = (spark.createDataFrame([(s,) for s in scores], "s long") for scores in ((1, 5, None), (1, 7, 9, 9, None)))
    rules = {name: {"accepted": {"s": (1, 2, 3, 4, 5)}} for name in ("good", "bad")}
    report = run_quality_suite({"good": good, "bad": bad}, rules)
    assert {(r.table_name, r.rule, r.failures, r.passed) for r in report.collect()} == {
        ("good", "accepted_values", 0, True), ("bad", "accepted_values", 2, False)}
    assert len(report.inputFiles()) > 0
    assert all(file.rpartition("/")[0].endswith("/bad") for file in report.inputFiles())
