"""Order and person features for the learned models, built with Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import day_of_week
from emporium.functions.geo import haversine_km
from emporium.functions.timestamps import elapsed_seconds
from emporium.plans.marts.common import order_scores


def order_purchase_features(fct_orders: DataFrame, fct_order_items: DataFrame, dim_products: DataFrame,
                            stg_customers: DataFrame, dim_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Per order, only values known when it was bought: the route (customer and main seller
    ZIP prefixes, states and centres, and the distance between them), product size, price,
    freight, the purchase time and the promised delivery time."""
    products = dim_products.groupBy("product_id").agg(
        F.first("product_category_name_en").alias("category"), F.max("product_weight_g").alias("weight_g"),
        (F.max("product_length_cm") * F.max("product_height_cm") * F.max("product_width_cm")).alias("volume_cm3"))
    items = fct_order_items.join(products, "product_id", "left")
    # The main seller of an order is the one with the highest item price (ties by seller id).
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("weight_g").alias("weight_g"), F.sum("volume_cm3").alias("volume_cm3"),
        F.countDistinct("seller_id").alias("sellers"),
        F.max(F.struct(F.col("price"), F.col("seller_id"))).getField("seller_id").alias("seller_id"),
        F.max(F.struct(F.col("price"), F.col("category"))).getField("category").alias("category"))
    centres = stg_geolocation.select("zip_code_prefix", "lat", "lng")
    customers = stg_customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip"), "customer_state")
    sellers = dim_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"), "seller_state",
                                 "seller_lat", "seller_lng")
    o = (fct_orders.select("order_id", "customer_id", "order_status", "purchased_at", "estimated_delivery_at",
                           "order_date", "days_to_deliver", "days_late", "is_late", "order_value", "freight_value",
                           "item_count")
         .join(per_order, "order_id", "left").join(customers, "customer_id", "left").join(sellers, "seller_id", "left")
         .join(centres.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("customer_lat"),
                              F.col("lng").alias("customer_lng")), "customer_zip", "left"))
    return o.select(
        "*",
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias("distance_km"),
        (elapsed_seconds("estimated_delivery_at", "purchased_at") / 86400).cast("double").alias("promised_days"),
        F.month("purchased_at").alias("purchase_month"), day_of_week("purchased_at").alias("purchase_dow"),
        F.hour("purchased_at").alias("purchase_hour"),
        (F.col("customer_state") == F.col("seller_state")).cast("double").alias("same_state"))


def order_outcome_features(fct_orders: DataFrame, fct_reviews: DataFrame) -> DataFrame:
    """Per reviewed order: the delivery outcome and the order's mean review score."""
    return fct_orders.join(order_scores(fct_reviews), "order_id", "inner").select(
        "order_id", "order_status", "order_date", "purchased_at", "days_to_deliver", "days_late",
        F.col("is_late").cast("double").alias("is_late"), "order_value", "freight_value", "item_count",
        (F.col("delivered_to_customer_at").isNull()).cast("double").alias("undelivered"),
        F.month("purchased_at").alias("purchase_month"), "order_score")
