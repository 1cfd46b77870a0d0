"""Order-level analyses: payment reconciliation, per-person summaries, purchase timing, and
products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import day_of_week
from emporium.functions.numeric import MONEY
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, is_sale, order_scores, sales


def payment_reconciliation(fct_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per order id found among orders or payment lines: amount paid (lines of 0 or more), amount
    due (item prices plus freight), their difference in whole cents, and a status."""
    paid = (stg_payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.col("payment_value").cast(MONEY)).alias("_paid"), F.count(F.lit(1)).alias("payment_lines")))
    due = fct_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", (F.col("order_value").cast(MONEY) + F.col("freight_value").cast(MONEY)).alias("_due"),
        F.lit(True).alias("_known"))
    joined = due.join(paid, "order_id", "full")
    paid_amount = F.coalesce(F.col("_paid"), F.lit(0).cast(MONEY))
    difference = paid_amount - F.col("_due")
    status = (F.when(F.col("_known").isNull(), "no_order").when(F.col("payment_lines").isNull(), "no_payment")
              .when(difference == 0, "match").when(difference < 0, "underpaid").otherwise("overpaid"))
    return joined.select(
        "order_id", paid_amount.cast("double").alias("paid_amount"), F.col("_due").cast("double").alias("due_amount"),
        difference.cast("double").alias("difference"),
        F.coalesce(F.col("payment_lines"), F.lit(0)).cast("long").alias("payment_lines"), status.alias("status"))


def customer_summary(fct_orders: DataFrame, fct_reviews: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per person in the customer records, over the whole history: orders, sales, GMV of sales,
    first and last purchase, distinct states of their records, and the mean order score."""
    people = (stg_customers.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id")
              .agg(F.count_distinct("customer_state").alias("states")))
    scored = fct_orders.where(F.col("customer_unique_id").isNotNull()).join(order_scores(fct_reviews), "order_id", "left")
    per_person = scored.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_sale()).alias("sales"),
        F.sum(F.when(is_sale(), F.col("order_value").cast(MONEY))).alias("_gmv"),
        F.min("purchased_at").alias("first_purchase_at"), F.max("purchased_at").alias("last_purchase_at"),
        F.avg("order_score").alias("mean_score"))
    out = people.join(per_person, "customer_unique_id", "left")
    return out.select(
        "customer_unique_id", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.col("_gmv"), F.lit(0).cast(MONEY)).cast("double").alias("gmv"),
        "first_purchase_at", "last_purchase_at", F.col("states").cast("long").alias("states"), "mean_score")


def purchase_weekday_hour(spark: SparkSession, stg_orders_lenient: DataFrame) -> DataFrame:
    """Orders per day of week (0 is Sunday) and hour of purchase, all 168 cells."""
    t = F.col("purchased_at")
    counts = (stg_orders_lenient.where(t.isNotNull())
              .groupBy(day_of_week(t).alias("day_of_week"), F.hour(t).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("orders")))
    # The 7 x 24 grid is fixed by the calendar.
    grid = spark.range(0, 7 * 24).select((F.col("id") / 24).cast("int").alias("day_of_week"),
                                         (F.col("id") % 24).cast("int").alias("hour"))
    return grid.join(F.broadcast(counts), ["day_of_week", "hour"], "left").select(
        "day_of_week", "hour", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))


def product_pairs(fct_orders: DataFrame, fct_order_items: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                  min_orders: int = 2) -> DataFrame:
    """Unordered pairs of distinct products (product_a < product_b) found together in at least
    ``min_orders`` window sales, with the number of such sales.

    A pair can reach ``min_orders`` only if each of its products appears in that many sales, so
    products below that support are removed before the self-join on order_id; the remaining
    pairs are counted by an ordinary aggregation with map-side combining.
    """
    baskets = (fct_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
               .join(sales(fct_orders, window).select("order_id"), "order_id", "inner").distinct())
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_support")).where(F.col("_support") >= min_orders)
    frequent = baskets.join(support.select("product_id"), "product_id", "left_semi")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders).select("product_a", "product_b", F.col("orders").cast("long")))


def payment_installment_value(stg_payments: DataFrame) -> DataFrame:
    """Per payment type and instalment count: payment lines, orders, mean and exact median line
    value, over the staged lines (value 0 or more). Credit terms at a glance."""
    lines = stg_payments.where(F.col("payment_type").isNotNull() & F.col("payment_installments").isNotNull())
    keys = ["payment_type", "payment_installments"]
    stats = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.avg("payment_value").alias("mean_value"))
    medians = exact_quantiles(lines, keys, "payment_value", {"median_value": 0.5})
    return stats.join(medians, keys, "left").select(*keys, "lines", "orders", "mean_value", "median_value")
