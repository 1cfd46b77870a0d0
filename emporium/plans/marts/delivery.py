"""Delivery marts: satisfaction by lateness band, and freight and delivery by customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.numeric import money_sum, percent, ratio
from emporium.operators.joins import join_null_safe
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, sales, scored_sales
from emporium.session import checkpointed

LATENESS_BANDS = ("on_time", "late_0_3", "late_4_7", "late_8_plus", "unknown")
LOW_SCORE = 2


def lateness_band() -> F.Column:
    late, days = F.col("is_late"), F.col("days_late")
    return (F.when(late.isNull(), "unknown").when(~late, "on_time")
            .when(days <= 3, "late_0_3").when(days <= 7, "late_4_7").otherwise("late_8_plus"))


def mart_delivery_satisfaction(spark: SparkSession, fct_orders: DataFrame, fct_reviews: DataFrame,
                               window: AnalysisWindow = DEFAULT_WINDOW, scored: DataFrame | None = None) -> DataFrame:
    """Per lateness band (all five, empty ones included): sales, mean delivery days, mean order
    score and the percent of scored orders scoring 2 or less. Scores are reduced to the order
    grain before the join, so an order with two reviews counts once. ``scored`` are the window's
    ``scored_sales`` if they are stored already."""
    if scored is None:
        scored = scored_sales(fct_orders, fct_reviews, window)
    per_band = scored.groupBy(lateness_band().alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days_to_deliver").alias("mean_days_to_deliver"),
        F.avg("order_score").alias("mean_score"),
        F.count_if(F.col("order_score") <= LOW_SCORE).alias("_low"), F.count("order_score").alias("_scored"))
    # Five fixed band names.
    bands = spark.createDataFrame([(b,) for b in LATENESS_BANDS], "band string")
    out = bands.join(per_band, "band", "left")
    return out.select(
        "band", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"), "mean_days_to_deliver", "mean_score",
        percent("_low", F.when(F.col("_scored") > 0, F.col("_scored"))).alias("low_score_pct"))


def mart_freight_by_region(fct_orders: DataFrame, stg_customers: DataFrame,
                           window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per state of the order's own customer record (unmatched ones form a null group): sales,
    freight, GMV, freight over GMV, exact median delivery days and late percent.

    Sales are summed per state and number of delivery days first. That small table is stored, as the
    totals and the medians both come from it."""
    states = stg_customers.select("customer_id", "customer_state")
    s = sales(fct_orders, window).join(states, "customer_id", "left")
    by_days = checkpointed(s.groupBy("customer_state", "days_to_deliver").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("freight_value").alias("_freight"), money_sum("order_value").alias("_gmv"),
        F.count_if(F.col("is_late")).alias("_late"), F.count("is_late").alias("_known")))
    totals = ("orders", "_freight", "_gmv", "_late", "_known")
    per_state = by_days.groupBy("customer_state").agg(*[F.sum(c).alias(c) for c in totals])
    medians = exact_quantiles(by_days, ["customer_state"], "days_to_deliver", {"median_days_to_deliver": 0.5}, weight="orders")
    out = join_null_safe(per_state, medians, ["customer_state"], "left")
    return out.select(
        "customer_state", F.col("orders").cast("long").alias("orders"),
        F.col("_freight").cast("double").alias("freight"), F.col("_gmv").cast("double").alias("gmv"),
        ratio(F.col("_freight"), F.when(F.col("_gmv") != 0, F.col("_gmv"))).alias("freight_to_gmv"),
        "median_days_to_deliver",
        percent("_late", F.when(F.col("_known") > 0, F.col("_known"))).alias("late_pct"))
