from __future__ import annotations

import os

import pytest

from emporium import jobs
from emporium.plans.marts import sql
from tests.conftest import assert_same_rows, data_root, duck

QUERIES = {
    "mart_growth": sql.MART_GROWTH_SQL,
    "mart_order_funnel": sql.MART_ORDER_FUNNEL_SQL,
    "rolling_sales_7d": sql.ROLLING_SALES_7D_SQL,
    "mart_rfm": sql.MART_RFM_SQL,
    "mart_cohorts": sql.MART_COHORTS_SQL,
    "mart_ltv": sql.MART_LTV_SQL,
    "mart_repeat_rate": sql.MART_REPEAT_RATE_SQL,
    "repeat_purchase_gaps": sql.REPEAT_PURCHASE_GAPS_SQL,
    "mart_delivery_satisfaction": sql.MART_DELIVERY_SATISFACTION_SQL,
    "mart_freight_by_region": sql.MART_FREIGHT_BY_REGION_SQL,
    "mart_seller_perf": sql.MART_SELLER_PERF_SQL,
    "mart_seller_pareto": sql.MART_SELLER_PARETO_SQL,
    "mart_seller_risk": sql.MART_SELLER_RISK_SQL,
    "dim_sellers_enriched": sql.DIM_SELLERS_ENRICHED_SQL,
    "seller_monthly_rank": sql.SELLER_MONTHLY_RANK_SQL,
    "mart_category_perf": sql.MART_CATEGORY_PERF_SQL,
    "dashboard_extract": sql.DASHBOARD_EXTRACT_SQL,
    "top_products_per_category": sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_mart_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), QUERIES[name])


def test_gmv_agrees_across_marts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    totals = [round(getattr(jobs, n)(spark, data_dir).agg({"gmv": "sum"}).collect()[0][0], 2)
              for n in ("mart_growth", "mart_seller_perf", "mart_category_perf")]
    assert totals[0] == totals[1] == totals[2]
