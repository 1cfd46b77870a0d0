"""Full refresh of the stored business marts from the warehouse models."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.plans.marts import categories, delivery, growth, retention, sellers
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, scored_sales
from emporium.plans.warehouse.build import run_concurrently
from emporium.plans.warehouse.models import Warehouse
from emporium.session import checkpointed
from emporium.sources.tables import TableStore

REFRESH_REPORT_SCHEMA = StructType([StructField("mart", StringType(), False), StructField("rows", LongType(), False)])

MARTS = ("mart_growth", "mart_order_funnel", "mart_rfm", "mart_cohorts", "mart_ltv", "mart_repeat_rate",
         "mart_delivery_satisfaction", "mart_freight_by_region", "mart_seller_perf", "mart_seller_pareto",
         "mart_seller_risk", "mart_category_perf", "dim_sellers_enriched")


def build_marts(wh: Warehouse, window: AnalysisWindow = DEFAULT_WINDOW, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The marts as lazy DataFrames over the given warehouse models.

    What several marts begin with is stored once and read by each: every person's sales by month, and
    the window's sales with their review scores.
    """
    spark = wh.spark
    history = checkpointed(retention.person_history(wh.fct_orders, window))
    buyers = retention.buyers_in(history)
    scored = checkpointed(scored_sales(wh.order_metrics, wh.fct_reviews, window).select(
        "order_id", "order_status", "days_to_deliver", "days_late", "is_late", "order_score"))
    perf = sellers.mart_seller_perf(wh.order_metrics, wh.fct_order_items, wh.fct_reviews, window, scored)
    return {
        "mart_growth": growth.mart_growth(spark, wh.order_metrics, window),
        "mart_order_funnel": growth.mart_order_funnel(wh.order_metrics, window),
        "mart_rfm": retention.mart_rfm(wh.fct_orders, window, as_of, buyers),
        "mart_cohorts": retention.mart_cohorts(wh.fct_orders, window, history),
        "mart_ltv": retention.mart_ltv(wh.fct_orders, window, history),
        "mart_repeat_rate": retention.mart_repeat_rate(wh.fct_orders, window, buyers),
        "mart_delivery_satisfaction": delivery.mart_delivery_satisfaction(spark, wh.order_metrics, wh.fct_reviews, window, scored),
        "mart_freight_by_region": delivery.mart_freight_by_region(wh.order_metrics, wh.stg_customers, window),
        "mart_seller_perf": perf,
        "mart_seller_pareto": sellers.mart_seller_pareto(perf),
        "mart_seller_risk": sellers.mart_seller_risk(perf),
        "mart_category_perf": categories.mart_category_perf(wh.order_metrics, wh.fct_order_items, wh.dim_products,
                                                            wh.fct_reviews, window, scored),
        "dim_sellers_enriched": sellers.dim_sellers_enriched(wh.dim_sellers, perf),
    }


def refresh_analytics_marts(wh: Warehouse, store: TableStore, window: AnalysisWindow = DEFAULT_WINDOW,
                            as_of: dt.date | None = None, workers: int = 4) -> DataFrame:
    """Store every mart by full refresh; ``mart_seller_perf`` is stored first and the marts
    derived from it read the stored table. Returns ``mart, rows``."""
    marts = build_marts(wh, window, as_of)
    rows = {"mart_seller_perf": store.replace("mart_seller_perf", marts["mart_seller_perf"])}
    perf = store.read("mart_seller_perf")
    marts["mart_seller_pareto"] = sellers.mart_seller_pareto(perf)
    marts["mart_seller_risk"] = sellers.mart_seller_risk(perf)
    marts["dim_sellers_enriched"] = sellers.dim_sellers_enriched(wh.dim_sellers, perf)
    rows.update(run_concurrently({name: partial(store.replace, name, marts[name])
                                  for name in MARTS if name != "mart_seller_perf"}, workers))
    return wh.spark.createDataFrame([(name, rows[name]) for name in MARTS], REFRESH_REPORT_SCHEMA)
