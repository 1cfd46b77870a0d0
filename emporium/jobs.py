"""Entry points: one function per job, each taking a session and the folder of raw tables.

Every job reads the raw tables under ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a
lazy DataFrame, except the jobs that store tables or run streams, which do their writing and
return a small report built from what they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.counting import first_and_last
from emporium.plans.analytics import experience, geography, history, orders
from emporium.plans.approx import estimates
from emporium.plans.learning import models
from emporium.plans.marts import categories, dashboard, delivery, growth, retention, sellers
from emporium.plans.marts import refresh
from emporium.plans.profiling import profile, report
from emporium.plans.quality import checks, suite
from emporium.plans.warehouse import build, load
from emporium.plans.warehouse.models import DIMENSION_MODELS, FACT_MODELS, STAGING_MODELS, Warehouse
from emporium.session import checkpointed, shared_dir
from emporium.sources import extracts
from emporium.sources.changes import ChangeTable
from emporium.sources.keyed import KeyedTable
from emporium.sources.raw import RawTables
from emporium.sources.schemas import RAW_TABLES
from emporium.sources.tables import TableStore
from emporium.streaming import jobs as streams


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(RawTables(spark, data_dir))


# Warehouse models --------------------------------------------------------------------------

def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_order_items


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_payments


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_reviews


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_sellers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_products


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_geolocation


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_dates


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_customers


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_sellers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_products


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_orders


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_order_items


def fct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_payments


def fct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_reviews


# Quality checks ----------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_raw(spark, data_dir).all())


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_keys(_raw(spark, data_dir).all())


def check_item_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_composite_key(_raw(spark, data_dir).items, ["order_id", "order_item_id"])


def check_relationship_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return checks.check_relationship_rows({name: wh.model(name) for name in STAGING_MODELS})


def check_delivered_has_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_delivered_has_date(_raw(spark, data_dir).orders)


def check_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_order_timeline(_raw(spark, data_dir).orders)


def check_negative_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_negative_payments(_raw(spark, data_dir).payments)


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    # Two models each read the medians per ZIP prefix and the latest answer per review.
    wh.stg_geolocation, wh.stg_reviews = checkpointed(wh.stg_geolocation), checkpointed(wh.stg_reviews)
    tables = dict(wh.raw.all())
    tables.update({name: wh.model(name) for name in STAGING_MODELS + DIMENSION_MODELS + FACT_MODELS})
    return suite.run_quality_suite(tables)


# Raw-data profile --------------------------------------------------------------------------

def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_nulls(_raw(spark, data_dir).all())


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_duplicates(_raw(spark, data_dir).all())


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_tables(_raw(spark, data_dir).all())


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.temporal_coverage(_raw(spark, data_dir).orders)


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.orders_by_month(_raw(spark, data_dir).orders)


def orders_first_last_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the first and the last six months, where data collection starts and breaks off."""
    return first_and_last(orders_by_month(spark, data_dir), "year_month", 6)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.status_distribution(_raw(spark, data_dir).orders)


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delivery_latency(_raw(spark, data_dir).orders)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.payment_type_mix(_raw(spark, data_dir).payments)


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.installment_distribution(_raw(spark, data_dir).payments)


def payment_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.payment_multiplicity(_raw(spark, data_dir).payments)


def payment_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.payment_value_stats(_raw(spark, data_dir).payments)


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_score_distribution(_raw(spark, data_dir).reviews)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_summary(_raw(spark, data_dir).reviews)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_response_time(_raw(spark, data_dir).reviews)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_coverage(_raw(spark, data_dir).products)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return profile.untranslated_categories(raw.products, raw.translation)


def product_measure_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_measure_nulls(_raw(spark, data_dir).products)


def geolocation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.geolocation_profile(_raw(spark, data_dir).geolocation)


def payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.payment_histogram(spark, _raw(spark, data_dir).payments)


def delivery_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delivery_histogram(spark, _raw(spark, data_dir).orders)


def null_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_matrix(spark, _raw(spark, data_dir).all())


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return profile.top_categories(raw.products, raw.translation)


# Business marts ----------------------------------------------------------------------------

def mart_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.mart_growth(spark, warehouse(spark, data_dir).order_metrics)


def mart_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.mart_order_funnel(warehouse(spark, data_dir).order_metrics)


def rolling_sales_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.rolling_sales_7d(spark, warehouse(spark, data_dir).order_metrics)


def mart_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.mart_rfm(warehouse(spark, data_dir).fct_orders)


def mart_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.mart_cohorts(warehouse(spark, data_dir).fct_orders)


def mart_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.mart_ltv(warehouse(spark, data_dir).fct_orders)


def mart_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.mart_repeat_rate(warehouse(spark, data_dir).fct_orders)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_purchase_gaps(warehouse(spark, data_dir).fct_orders)


def mart_delivery_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return delivery.mart_delivery_satisfaction(spark, wh.order_metrics, wh.fct_reviews)


def mart_freight_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return delivery.mart_freight_by_region(wh.order_metrics, wh.stg_customers)


def _seller_perf(wh: Warehouse) -> DataFrame:
    return sellers.mart_seller_perf(wh.order_metrics, wh.fct_order_items, wh.fct_reviews)


def mart_seller_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _seller_perf(warehouse(spark, data_dir))


def mart_seller_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.mart_seller_pareto(_seller_perf(warehouse(spark, data_dir)))


def mart_seller_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.mart_seller_risk(_seller_perf(warehouse(spark, data_dir)))


def dim_sellers_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return sellers.dim_sellers_enriched(wh.dim_sellers, _seller_perf(wh))


def seller_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return sellers.seller_monthly_rank(wh.order_metrics, wh.fct_order_items)


def mart_category_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return categories.mart_category_perf(wh.order_metrics, wh.fct_order_items, wh.dim_products, wh.fct_reviews)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return categories.top_products_per_category(wh.order_metrics, wh.fct_order_items, wh.dim_products)


# Order, customer and geographic analyses ---------------------------------------------------

def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return orders.payment_reconciliation(wh.order_metrics, wh.stg_payments)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return orders.customer_summary(wh.fct_orders, wh.fct_reviews, wh.stg_customers)


def purchase_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.purchase_weekday_hour(spark, warehouse(spark, data_dir).stg_orders)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return orders.product_pairs(wh.order_metrics, wh.fct_order_items)


def state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return geography.state_flows(wh.order_metrics, wh.fct_order_items, wh.stg_customers, wh.stg_sellers)


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return geography.shipping_distance(wh.order_metrics, wh.fct_order_items, wh.stg_customers, wh.stg_sellers,
                                       wh.stg_geolocation)


# Approximate answers -----------------------------------------------------------------------

def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_monthly_buyers(warehouse(spark, data_dir).fct_orders)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return estimates.approx_delivery_quantiles(wh.fct_orders, wh.stg_customers)


def approx_zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_zip_centres(_raw(spark, data_dir).geolocation)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_products(_raw(spark, data_dir).items)


# Stored builds ------------------------------------------------------------------------------

def _area(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A stable folder under the shared folder for one purpose and one input folder, so that a
    re-run replaces what an earlier run stored."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/emporium/{purpose}/{digest}"


def _warehouse_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, _area(spark, data_dir, "warehouse"))


def load_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in RAW_TABLES}
    return extracts.load_raw_extracts(spark, manifest, TableStore(spark, _area(spark, data_dir, "raw")))


def load_and_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract files in a folder, each as CSV if ``<table>.csv`` is there and else as Parquet,
    and build the warehouse from the stored raw tables."""
    folder = data_dir.rstrip("/")
    manifest = {name: f"{folder}/{name}.csv" for name in RAW_TABLES}
    manifest = {name: path if extracts.exists(spark, path) else f"{folder}/{name}.parquet" for name, path in manifest.items()}
    stores = [TableStore(spark, _area(spark, data_dir, purpose)) for purpose in ("raw", "warehouse")]
    return load.load_and_build_warehouse(spark, manifest, *stores)


def validate_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, _area(spark, data_dir, "validated"))
    return extracts.validate_raw_extracts(_raw(spark, data_dir).all(), store)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.build_warehouse(warehouse(spark, data_dir), _warehouse_store(spark, data_dir))


def refresh_analytics_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _warehouse_store(spark, data_dir)
    wh = warehouse(spark, data_dir)
    # Always built anew, so that every mart comes from the raw tables as they are now.
    build.build_warehouse(wh, store)
    stored = build.StoredWarehouse(wh, store)
    return refresh.refresh_analytics_marts(stored, TableStore(spark, _area(spark, data_dir, "marts")))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, _area(spark, data_dir, "profile"))
    store.replace("profile_report", report.profile_report(spark, _raw(spark, data_dir).all()))
    return store.read("profile_report")


# Streams ------------------------------------------------------------------------------------

def _arriving(data_dir: str, table: str) -> str:
    """A raw table as a stream source, be it one file or a folder of part files. A stream needs a
    folder or a pattern; this one matches the table's own name only."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    area = _area(spark, data_dir, "stream_daily_sales")
    return streams.stream_daily_sales(spark, _arriving(data_dir, "order_headers"), _raw(spark, data_dir).items,
                                      TableStore(spark, f"{area}/tables"), f"{area}/checkpoint")


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    area = _area(spark, data_dir, "stream_latest_reviews")
    table = KeyedTable(spark, f"{area}/reviews", ["review_id"], streams.REVIEW_TABLE_SCHEMA)
    return streams.stream_latest_reviews(spark, _arriving(data_dir, "order_reviews"), table, f"{area}/checkpoint")


def stream_late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    area = _area(spark, data_dir, "stream_late_delivery_alerts")
    return streams.stream_late_delivery_alerts(spark, _arriving(data_dir, "order_headers"), f"{area}/alerts",
                                               f"{area}/checkpoint")


def upsert_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    area = _area(spark, data_dir, "order_fact_stream")
    fact = ChangeTable(spark, f"{area}/fact", ["order_id"], streams.FACT_SCHEMA)
    return streams.upsert_fct_orders(spark, _arriving(data_dir, "order_headers"), _arriving(data_dir, "order_items"),
                                     _raw(spark, data_dir).customers, fact, f"{area}/checkpoint")


# Learned models -----------------------------------------------------------------------------

def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return models.delivery_days_model(wh.order_metrics, wh.fct_order_items, wh.dim_products, wh.stg_customers,
                                      wh.dim_sellers, wh.stg_geolocation)


def low_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return models.low_score_model(wh.order_metrics, wh.fct_reviews)


def repeat_buyer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return models.repeat_buyer_model(wh.fct_orders, wh.fct_order_items, wh.dim_products, wh.fct_reviews, wh.stg_customers)


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(warehouse(spark, data_dir).fct_orders)


def category_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return models.category_gmv_forecast(wh.order_metrics, wh.fct_order_items, wh.dim_products)


# Further analyses ---------------------------------------------------------------------------

def payment_installment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.payment_installment_value(warehouse(spark, data_dir).stg_payments)


def seller_shipping_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return geography.seller_shipping_sla(wh.order_metrics, wh.fct_order_items)


def review_response_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return geography.review_response_by_state(wh.order_metrics, wh.fct_reviews, wh.stg_customers)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return history.customer_address_history(wh.stg_orders, wh.stg_customers)


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.open_orders_daily(spark, warehouse(spark, data_dir).stg_orders)


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return experience.seller_record_at_purchase(wh.stg_orders, wh.stg_order_items, _raw(spark, data_dir).reviews)


def delivery_promise_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return experience.delivery_promise_by_route(wh.order_metrics, wh.stg_order_items, wh.stg_customers, wh.stg_sellers)


def retention_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return experience.retention_by_first_delivery(wh.fct_orders, wh.fct_reviews)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat table of sold items as CSV; each run replaces the extract of the last one."""
    wh = warehouse(spark, data_dir)
    items = dashboard.dashboard_items(wh.fct_orders, wh.fct_order_items, wh.fct_reviews, wh.stg_customers, wh.stg_sellers, wh.dim_products)
    return dashboard.publish_dashboard_extract(items, TableStore(spark, _area(spark, data_dir, "exports")))
