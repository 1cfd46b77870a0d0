"""Fact models: orders, order items, payments, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.numeric import money_sum_or_zero, safe_ratio
from emporium.functions.timestamps import elapsed_days

ORDER_TIMESTAMPS = ("purchased_at", "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at",
                    "estimated_delivery_at")


def order_metrics(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Every order with its value, freight, item count and delivery metrics: the order fact
    without the person, for the many marts that never look at the person.

    Items are aggregated to the order grain first (partial aggregation on the map side), then
    joined on order_id, which reuses the aggregate's hash partitioning.
    """
    items = stg_order_items.groupBy("order_id").agg(
        money_sum_or_zero("price").alias("order_value"),
        money_sum_or_zero("freight_value").alias("freight_value"),
        F.count(F.lit(1)).alias("item_count"))
    return delivery_metrics(stg_orders.join(items, "order_id", "left"))


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Staged orders that carry their item totals (null without items), with delivery metrics."""
    delivered, estimate = F.col("delivered_to_customer_at"), F.col("estimated_delivery_at")
    return orders.select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
        F.coalesce(F.col("order_value"), F.lit(0)).cast("double").alias("order_value"),
        F.coalesce(F.col("freight_value"), F.lit(0)).cast("double").alias("freight_value"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
        elapsed_days(delivered, "purchased_at").alias("days_to_deliver"),
        elapsed_days(delivered, estimate).alias("days_late"),
        (delivered > estimate).alias("is_late"),
        F.to_date("purchased_at").alias("order_date"),
    )


def fct_orders(stg_orders: DataFrame, stg_order_items: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Every order with its person, value, freight, item count and delivery metrics. The person
    is found last, through the order's own customer_id."""
    people = stg_customers.select("customer_id", "customer_unique_id")
    metrics = order_metrics(stg_orders, stg_order_items)
    joined = metrics.join(people, "customer_id", "left")
    return joined.select("order_id", "customer_id", "customer_unique_id",
                         *[c for c in metrics.columns if c not in ("order_id", "customer_id")])


def fct_order_items(stg_order_items: DataFrame) -> DataFrame:
    """Items with freight over price, exact to 4 places; null unless the price is above 0."""
    return stg_order_items.withColumn("freight_ratio", safe_ratio("freight_value", "price", 4))


def fct_payments(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def fct_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Reviews with the whole days from creation to answer (negative when answered first)."""
    return stg_reviews.withColumn("response_days", elapsed_days("review_answered_at", "review_created_at"))
