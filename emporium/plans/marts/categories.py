"""Category marts: performance per English category and its best-selling products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import MONEY, percent
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, sale_items, sales, scored_sales


def _category_items(fct_orders: DataFrame, fct_order_items: DataFrame, dim_products: DataFrame,
                    window: AnalysisWindow, order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Items of window sales with their English category; a product with several dimension
    rows counts under each, an unknown product under null."""
    items = sale_items(sales(fct_orders, window), fct_order_items, order_columns)
    products = dim_products.select(F.col("product_id").alias("_pid"), "product_category_name_en")
    return items.join(products, items["product_id"] == products["_pid"], "left").drop("_pid")


def mart_category_perf(fct_orders: DataFrame, fct_order_items: DataFrame, dim_products: DataFrame,
                       fct_reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                       scored: DataFrame | None = None) -> DataFrame:
    """Per English category: sales, items, GMV, share of all GMV and the mean order score, each
    order counted once per category. ``scored`` are the window's ``scored_sales`` if they are stored already."""
    if scored is None:
        scored = scored_sales(fct_orders, fct_reviews, window)
    items = _category_items(scored, fct_order_items, dim_products, None, ("order_score",))
    per_order = items.groupBy("product_category_name_en", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(F.col("price").cast(MONEY)).alias("_gmv"),
        F.first("order_score").alias("order_score"))
    per_category = per_order.groupBy("product_category_name_en").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("_items").alias("items"), F.sum("_gmv").alias("_gmv"),
        F.avg("order_score").alias("mean_score"))
    # One row per category: the total over this small table needs no second pass upstream.
    total = F.sum("_gmv").over(Window.partitionBy())
    return per_category.select(
        "product_category_name_en", F.col("sales").cast("long").alias("sales"), F.col("items").cast("long").alias("items"),
        F.col("_gmv").cast("double").alias("gmv"),
        percent(F.col("_gmv"), F.when(total != 0, total)).alias("gmv_share"), "mean_score")


def top_products_per_category(fct_orders: DataFrame, fct_order_items: DataFrame, dim_products: DataFrame,
                              window: AnalysisWindow = DEFAULT_WINDOW, k: int = 5) -> DataFrame:
    """The k products with the most item rows in each English category (ties by product id).

    The per-category top-k is a ranked window with a partial limit before the shuffle, so a
    category holding most products sends at most k rows per partition."""
    items = _category_items(fct_orders, fct_order_items, dim_products, window)
    per_product = items.groupBy("product_category_name_en", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price").cast(MONEY)).cast("double").alias("gmv"))
    w = Window.partitionBy("product_category_name_en").orderBy(F.col("items").desc(), F.col("product_id").asc_nulls_last())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("product_category_name_en", "product_id",
                                                    F.col("items").cast("long").alias("items"), "gmv", "rank")
