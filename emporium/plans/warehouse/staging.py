"""Staging models: typed, renamed and cleaned views of the raw tables.

Staging stays lazy. Each model is a DataFrame that Catalyst inlines into whatever reads it, so a
filter or a column choice downstream still reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.geo import COUNTRY_BOX, Box
from emporium.functions.timestamps import parse_strict
from emporium.operators.dedup import keep_first
from emporium.operators.joins import join_null_safe
from emporium.operators.quantiles import exact_quantile_of_columns

# Manual English names for two source categories the lookup lacks.
DEFAULT_CATEGORY_OVERRIDES: dict[str, str] = {
    "pc_gamer": "PC Gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "Portable Kitchen & Food Processors",
}
UNKNOWN = "unknown"
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def stg_orders(order_headers: DataFrame) -> DataFrame:
    o = order_headers
    return o.select(
        "order_id", "customer_id", "order_status",
        parse_strict("order_purchase_timestamp", "order_purchase_timestamp").alias("purchased_at"),
        parse_strict("order_approved_at", "order_approved_at").alias("approved_at"),
        parse_strict("order_delivered_carrier_date", "order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        parse_strict("order_delivered_customer_date", "order_delivered_customer_date").alias("delivered_to_customer_at"),
        parse_strict("order_estimated_delivery_date", "order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    return order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_strict("shipping_limit_date", "shipping_limit_date").alias("shipping_limit_at"),
        "price", "freight_value",
    )


def stg_payments(order_payments: DataFrame) -> DataFrame:
    """Lines with a value of 0 or more; negative, null and NaN values drop out, zeros stay."""
    value = F.col("payment_value")
    return order_payments.where((value >= 0) & ~F.isnan(value)).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def review_latest_order() -> list:
    """The order that picks a review id's row: latest answer first, an unanswered row before all;
    ties to the smallest order id, then the smallest score, then the earliest creation."""
    return [
        F.col("review_answered_at").desc_nulls_first(),
        F.col("order_id").asc_nulls_last(),
        F.col("review_score").asc_nulls_last(),
        F.col("review_created_at").asc_nulls_last(),
    ]


def stg_reviews(order_reviews: DataFrame) -> DataFrame:
    """One row per review id (null ids form one group), the latest answer kept."""
    parsed = order_reviews.select(
        "review_id", "order_id", "review_score",
        parse_strict("review_creation_date", "review_creation_date").alias("review_created_at"),
        parse_strict("review_answer_timestamp", "review_answer_timestamp").alias("review_answered_at"),
    )
    return keep_first(parsed, ["review_id"], review_latest_order())


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stg_products(products: DataFrame, translation: DataFrame,
                 overrides: Mapping[str, str] = DEFAULT_CATEGORY_OVERRIDES) -> DataFrame:
    """Products with an English category: the lookup's name, else a manual override, else
    'unknown'. A category listed twice in the lookup yields its products twice.

    The lookup is a fixed table of about seventy categories, so it is broadcast.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("_lookup_name"),
        F.col("product_category_name_english").alias("_english"))
    joined = products.join(F.broadcast(lookup), products["product_category_name"] == lookup["_lookup_name"], "left")
    raw_category = F.col("product_category_name")
    if overrides:
        pairs = []
        for source, english in overrides.items():
            pairs += [F.lit(source), F.lit(english)]
        override = F.try_element_at(F.create_map(*pairs), raw_category)
    else:
        override = F.lit(None).cast("string")
    return joined.select(
        "product_id",
        F.coalesce(raw_category, F.lit(UNKNOWN)).alias("product_category_name"),
        F.coalesce(F.col("_english"), override, F.lit(UNKNOWN)).alias("product_category_name_en"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in PRODUCT_MEASURES],
    )


def in_box_distinct_points(geolocation: DataFrame, box: Box = COUNTRY_BOX) -> DataFrame:
    """Points inside the box (edges included, null coordinates out), exact duplicates removed."""
    return (geolocation.where(box.contains("geolocation_lat", "geolocation_lng"))
            .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
                    F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"))
            .distinct())


def stg_geolocation(geolocation: DataFrame, box: Box = COUNTRY_BOX) -> DataFrame:
    """One point per ZIP prefix: exact median latitude and longitude of its distinct in-box
    points, and the greatest city and state in binary order, each taken independently.

    Medians use the bucketed selection of ``exact_quantiles``, so a ZIP prefix holding a large
    share of all points never sits in one aggregation buffer.
    """
    points = in_box_distinct_points(geolocation, box)
    names = points.groupBy("zip_code_prefix").agg(F.max("city").alias("city"), F.max("state").alias("state"))
    medians = exact_quantile_of_columns(points, ["zip_code_prefix"], {"lat": "lat", "lng": "lng"}, 0.5)
    out = join_null_safe(names, medians, ["zip_code_prefix"], "left")
    return out.select("zip_code_prefix", "lat", "lng", "city", "state")
