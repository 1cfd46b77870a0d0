"""Approximate answers for very large volumes: distinct buyers, delivery quantiles, ZIP centres
and top products. Each uses a bounded-memory sketch that Spark merges map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import year_month
from emporium.functions.geo import COUNTRY_BOX, Box
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, sales
from emporium.plans.warehouse.staging import in_box_distinct_points

# Relative standard deviation of the distinct-count sketch; 5% error is five deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Counters of the frequent-items sketch; its error is about 3.5 / TRACKED_PRODUCTS of all rows.
TRACKED_PRODUCTS = 50_000


def approx_monthly_buyers(fct_orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per window month with sales: the exact sales count and a HyperLogLog estimate of distinct
    buying persons, capped at the sales count."""
    s = sales(fct_orders, window, with_person=True)
    monthly = s.groupBy(year_month("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("sales"), F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("_est"))
    return monthly.select("year_month", "sales", F.least(F.col("_est"), F.col("sales")).cast("double").alias("approx_buyers"))


def approx_delivery_quantiles(fct_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state (null is one group): delivered orders and sketch-based median and
    95th percentile of days to deliver; each estimate is a value that occurs in the group."""
    o = (fct_orders.where(F.col("days_to_deliver").isNotNull())
         .join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left"))
    q = F.percentile_approx("days_to_deliver", [0.5, 0.95], QUANTILE_ACCURACY)
    per_state = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per_state.select("customer_state", F.col("orders").cast("long").alias("orders"),
                            F.col("_q")[0].cast("int").alias("approx_median_days"),
                            F.col("_q")[1].cast("int").alias("approx_p95_days"))


def approx_zip_centres(geolocation: DataFrame, box: Box = COUNTRY_BOX) -> DataFrame:
    """One point per ZIP prefix from sketch-based medians of its distinct in-box points."""
    points = in_box_distinct_points(geolocation, box)
    return points.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("lat", 0.5, QUANTILE_ACCURACY).alias("lat"),
        F.percentile_approx("lng", 0.5, QUANTILE_ACCURACY).alias("lng"),
        F.max("city").alias("city"), F.max("state").alias("state"))


def approx_top_products(order_items: DataFrame, k: int = 100) -> DataFrame:
    """Up to k products with the most item rows; every product with at least N/k rows appears."""
    found = order_items.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {TRACKED_PRODUCTS})").alias("_top"))
    return found.select(F.explode("_top").alias("_p")).select(F.col("_p.item").alias("product_id"),
                                                              F.col("_p.count").alias("approx_items"))
