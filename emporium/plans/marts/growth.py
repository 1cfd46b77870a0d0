"""Growth marts: monthly GMV, the order funnel, and daily sales with a trailing week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import month_index
from emporium.functions.numeric import MONEY, money_sum, percent, ratio
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, day_spine, month_spine, sales


def mart_growth(spark: SparkSession, fct_orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per month of the window (months without sales included): sales, exact GMV, average order
    value and the GMV change on the previous month in percent.

    Orders are first summed to one row per month; only these few rows pass through the window that
    finds the previous month.
    """
    monthly = (sales(fct_orders, window).groupBy(month_index("order_date").alias("month_index"))
               .agg(F.count(F.lit(1)).alias("sales"), money_sum("order_value").alias("_gmv")))
    months = month_spine(spark, window).join(monthly, "month_index", "left").select(
        "month_index", "year_month", F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.col("_gmv"), F.lit(0).cast(MONEY)).alias("_gmv"))
    out = months.withColumn("_prev", F.lag("_gmv").over(Window.orderBy("month_index")))
    gmv = F.col("_gmv").cast("double")
    prev = F.col("_prev").cast("double")
    return out.select(
        "year_month", "sales", gmv.alias("gmv"),
        ratio(gmv, F.when(F.col("sales") > 0, F.col("sales"))).alias("avg_order_value"),
        F.when(prev != 0, (F.col("_gmv") - F.col("_prev")).cast("double") / prev * 100.0).alias("gmv_change_pct"))


FUNNEL_STAGES = (
    ("purchased", "purchased_at"),
    ("approved", "approved_at"),
    ("delivered_to_carrier", "delivered_to_carrier_at"),
    ("delivered_to_customer", "delivered_to_customer_at"),
)


def mart_order_funnel(fct_orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Orders of any status purchased in the window that reached each stage, with each stage's
    share of the one before. One aggregation, then four rows."""
    in_window = fct_orders.where(window.contains(F.col("order_date")))
    counts = in_window.agg(*[F.count(ts).alias(f"s{i}") for i, (_, ts) in enumerate(FUNNEL_STAGES)])
    rows = []
    for i, (stage, _) in enumerate(FUNNEL_STAGES):
        share = F.lit(None).cast("double") if i == 0 else percent(f"s{i}", F.when(F.col(f"s{i - 1}") != 0, F.col(f"s{i - 1}")))
        rows.append(F.struct(F.lit(stage).alias("stage"), F.lit(i + 1).alias("stage_order"),
                             F.col(f"s{i}").cast("long").alias("orders"), share.alias("pct_of_previous")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rolling_sales_7d(spark: SparkSession, fct_orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                     days: int = 7) -> DataFrame:
    """Daily sales and GMV for every day of the window, with the GMV of the trailing ``days``
    days inside the window. Each day's total is sent to the days it counts toward, then summed,
    which keeps the work in ordinary aggregations."""
    daily = (sales(fct_orders, window).groupBy(F.col("order_date").alias("date"))
             .agg(F.count(F.lit(1)).alias("sales"), money_sum("order_value").alias("_gmv")))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "date", "_gmv").select(
        F.date_add("date", F.col("_k")).alias("date"), "_gmv")
    trailing = spread.groupBy("date").agg(F.sum("_gmv").alias("_gmv_7d"))
    out = day_spine(spark, window).join(daily, "date", "left").join(trailing, "date", "left")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "date", F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.col("_gmv"), zero).cast("double").alias("gmv"),
        F.coalesce(F.col("_gmv_7d"), zero).cast("double").alias("gmv_7d"))
