from __future__ import annotations

import os

import pytest

from emporium import jobs
from emporium.plans.warehouse import sql
from tests.conftest import assert_same_rows, data_root, duck

MODELS = {
    "stg_orders": sql.STG_ORDERS_SQL, "stg_order_items": sql.STG_ORDER_ITEMS_SQL,
    "stg_payments": sql.STG_PAYMENTS_SQL, "stg_reviews": sql.STG_REVIEWS_SQL,
    "stg_customers": sql.STG_CUSTOMERS_SQL, "stg_sellers": sql.STG_SELLERS_SQL,
    "stg_products": sql.STG_PRODUCTS_SQL, "stg_geolocation": sql.STG_GEOLOCATION_SQL,
    "dim_customers": sql.DIM_CUSTOMERS_SQL, "dim_sellers": sql.DIM_SELLERS_SQL,
    "dim_products": sql.DIM_PRODUCTS_SQL, "dim_dates": sql.DIM_DATES_SQL,
    "fct_orders": sql.FCT_ORDERS_SQL, "fct_order_items": sql.FCT_ORDER_ITEMS_SQL,
    "fct_payments": sql.FCT_PAYMENTS_SQL, "fct_reviews": sql.FCT_REVIEWS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("model", sorted(MODELS))
def test_model_matches_sql(spark, model, folder):
    data_dir = os.path.join(data_root(), folder) if folder != "odd" else os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    df = getattr(jobs, model)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), MODELS[model])
