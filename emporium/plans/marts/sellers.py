"""Seller marts: performance, GMV concentration, risk flags, monthly ranks and the enriched
seller dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import year_month
from emporium.functions.numeric import MONEY, percent, ratio
from emporium.operators.joins import join_null_safe
from emporium.operators.ranking import rank_descending
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, sale_items, sales, scored_sales

PERF_COLUMNS = ("sales", "items", "gmv", "mean_score", "mean_days_to_deliver", "late_pct")


def mart_seller_perf(fct_orders: DataFrame, fct_order_items: DataFrame, fct_reviews: DataFrame,
                     window: AnalysisWindow = DEFAULT_WINDOW, scored: DataFrame | None = None) -> DataFrame:
    """Per seller with items in window sales: sales, items, GMV, and order-level means. ``scored`` are
    the window's ``scored_sales`` if they are stored already.

    Items are first reduced to one row per seller and order (items and GMV), so each order's
    score, delivery days and lateness count once per seller. A seller holding a large share of
    all items is reduced map-side before any shuffle by seller.
    """
    if scored is None:
        scored = scored_sales(fct_orders, fct_reviews, window)
    items = sale_items(scored, fct_order_items, ("order_score", "days_to_deliver", "is_late"))
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(F.col("price").cast(MONEY)).alias("_gmv"),
        F.first("order_score").alias("order_score"), F.first("days_to_deliver").alias("days_to_deliver"),
        F.first("is_late").alias("is_late"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("_items").alias("items"), F.sum("_gmv").alias("_gmv"),
        F.avg("order_score").alias("mean_score"), F.avg("days_to_deliver").alias("mean_days_to_deliver"),
        F.count_if(F.col("is_late")).alias("_late"), F.count("is_late").alias("_known"))
    return per_seller.select(
        "seller_id", F.col("sales").cast("long").alias("sales"), F.col("items").cast("long").alias("items"),
        F.col("_gmv").cast("double").alias("gmv"), "mean_score", "mean_days_to_deliver",
        percent("_late", F.when(F.col("_known") > 0, F.col("_known"))).alias("late_pct"))


def mart_seller_pareto(seller_perf: DataFrame, share: float = 0.8) -> DataFrame:
    """Sellers ranked by GMV (ties by id), with cumulative GMV and share; ``in_top_80`` marks the
    fewest sellers that reach ``share`` of all GMV. Ranks come from value buckets, not from one
    window over all sellers."""
    total = seller_perf.agg(F.sum(F.col("gmv").cast(MONEY))).scalar()
    ranked = rank_descending(seller_perf.select("seller_id", "gmv"), [], "gmv", "seller_id", running_total=True)
    cum = F.col("running_value")
    before = (cum.cast(MONEY) - F.col("gmv").cast(MONEY)).cast("double")
    return ranked.select(
        "seller_id", "rank", "gmv", cum.alias("cumulative_gmv"),
        ratio(cum, F.when(total != 0, total)).alias("cumulative_share"),
        (ratio(before, F.when(total != 0, total)) < share).alias("in_top_80"))


def mart_seller_risk(seller_perf: DataFrame, min_sales: int = 10, score_below: float = 3.5,
                     late_above: float = 20.0) -> DataFrame:
    """Sellers with at least ``min_sales`` sales and a low mean score or a high late percent; a
    null metric does not meet its condition."""
    low = F.coalesce(F.col("mean_score") < score_below, F.lit(False))
    late = F.coalesce(F.col("late_pct") > late_above, F.lit(False))
    return seller_perf.select("seller_id", "sales", "mean_score", "late_pct",
                              ((F.col("sales") >= min_sales) & (low | late)).alias("at_risk"))


def dim_sellers_enriched(dim_sellers: DataFrame, seller_perf: DataFrame) -> DataFrame:
    """The seller dimension with the performance columns; null for sellers without sales."""
    return join_null_safe(dim_sellers, seller_perf.select("seller_id", *PERF_COLUMNS), ["seller_id"], "left")


def seller_monthly_rank(fct_orders: DataFrame, fct_order_items: DataFrame,
                        window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each seller's GMV and orders per window month, ranked within the month by GMV (ties by
    seller id, null last). Ranks use value buckets within each month."""
    items = sale_items(sales(fct_orders, window).withColumn("year_month", year_month("order_date")),
                       fct_order_items, ("year_month",))
    monthly = items.groupBy("year_month", "seller_id").agg(
        F.sum(F.col("price").cast(MONEY)).cast("double").alias("gmv"), F.count_distinct("order_id").alias("orders"))
    ranked = rank_descending(monthly, ["year_month"], "gmv", "seller_id")
    return ranked.select("year_month", "seller_id", "gmv", F.col("orders").cast("long").alias("orders"),
                         F.col("rank").cast("int").alias("rank"))
