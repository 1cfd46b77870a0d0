from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.analytics import sql
from tests.conftest import assert_same_rows, data_root, duck

QUERIES = {
    "payment_reconciliation": sql.PAYMENT_RECONCILIATION_SQL,
    "customer_summary": sql.CUSTOMER_SUMMARY_SQL,
    "purchase_weekday_hour": sql.PURCHASE_WEEKDAY_HOUR_SQL,
    "product_pairs": sql.PRODUCT_PAIRS_SQL,
    "state_flows": sql.STATE_FLOWS_SQL,
    "shipping_distance": sql.SHIPPING_DISTANCE_SQL,
    "payment_installment_value": sql.PAYMENT_INSTALLMENT_VALUE_SQL,
    "seller_shipping_sla": sql.SELLER_SHIPPING_SLA_SQL,
    "review_response_by_state": sql.REVIEW_RESPONSE_BY_STATE_SQL,
    "customer_address_history": sql.CUSTOMER_ADDRESS_HISTORY_SQL,
    "open_orders_daily": sql.OPEN_ORDERS_DAILY_SQL,
    "seller_record_at_purchase": sql.SELLER_RECORD_AT_PURCHASE_SQL,
    "delivery_promise_by_route": sql.DELIVERY_PROMISE_BY_ROUTE_SQL,
    "retention_by_first_delivery": sql.RETENTION_BY_FIRST_DELIVERY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_analysis_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), QUERIES[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_monthly_buyers_within_bounds(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    fo = jobs.fct_orders(spark, data_dir)
    exact = (fo.where(~F.col("order_status").isin("canceled", "unavailable") & F.col("customer_unique_id").isNotNull()
                      & F.col("order_date").between("2017-01-01", "2018-08-31"))
             .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
             .agg(F.count_distinct("customer_unique_id").alias("exact"), F.count("*").alias("n")))
    got = jobs.approx_monthly_buyers(spark, data_dir).join(exact, "year_month", "full").collect()
    assert got
    for r in got:
        assert r.sales == r.n
        assert abs(r.approx_buyers - r.exact) <= 0.05 * r.exact
        assert r.approx_buyers <= r.sales


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delivery_quantiles_rank_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, data_dir).collect()}
    fo = jobs.fct_orders(spark, data_dir).where(F.col("days_to_deliver").isNotNull())
    states = jobs.stg_customers(spark, data_dir).select("customer_id", "customer_state")
    values = {}
    for r in fo.join(states, "customer_id", "left").select("customer_state", "days_to_deliver").collect():
        values.setdefault(r.customer_state, []).append(r.days_to_deliver)
    assert set(values) == set(got)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].orders == n
        for value, p in ((got[state].approx_median_days, 0.5), (got[state].approx_p95_days, 0.95)):
            assert value in vals
            lo = vals.index(value)
            hi = n - 1 - vals[::-1].index(value)
            target = p * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    items = jobs.stg_order_items(spark, data_dir).where(F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r.product_id: r.approx_items for r in jobs.approx_top_products(spark, data_dir).collect()}
    assert len(got) <= 100
    for pid, c in exact.items():
        if c * 100 >= n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] <= est <= exact[pid] + 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_zip_centres_ranks(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.zip_code_prefix: r for r in jobs.approx_zip_centres(spark, data_dir).collect()}
    exact = {r.zip_code_prefix: r for r in jobs.stg_geolocation(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for z, r in exact.items():
        assert got[z].city == r.city and got[z].state == r.state
