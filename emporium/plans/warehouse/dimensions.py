"""Dimension models: calendar, customers (one row per person), sellers, products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import day_name, day_of_week, month_name, year_month
from emporium.operators.dedup import keep_first
from emporium.plans.warehouse.staging import PRODUCT_MEASURES

DEFAULT_CALENDAR = (dt.date(2017, 1, 1), dt.date(2018, 8, 31))


def dim_dates(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0], end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from start to end, both included: date parts, Sunday-based weekday (0 is
    Sunday), English names padded to 9 characters, weekend flags and the 'yyyy-MM' month."""
    days = (end - start).days + 1
    d = F.col("date")
    dow = day_of_week(d)
    return (spark.range(0, max(days, 0))
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
            .select(
                "date",
                F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
                month_name(d).alias("month_name"), dow.alias("day_of_week"), day_name(d).alias("day_name"),
                dow.isin(0, 6).alias("is_weekend"), (~dow.isin(0, 6)).alias("is_weekday"),
                year_month(d).alias("year_month")))


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person: the record of their earliest order (a record without orders ranks
    last; ties to the smallest customer_id), with that first order date.

    The first order date is aggregated to the customer_id grain before the join, so orders never
    multiply customer rows.
    """
    first = stg_orders.groupBy("customer_id").agg(F.to_date(F.min("purchased_at")).alias("first_order_date"))
    records = stg_customers.join(first, "customer_id", "left")
    order = [F.col("first_order_date").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    kept = keep_first(records, ["customer_unique_id"], order)
    return kept.select("customer_unique_id", "customer_id", "customer_zip_code_prefix", "customer_city",
                       "customer_state", "first_order_date")


def dim_sellers(stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Sellers with the representative point of their ZIP prefix; null when it has none."""
    centres = stg_geolocation.select(F.col("zip_code_prefix").alias("_zip"), F.col("lat").alias("seller_lat"),
                                     F.col("lng").alias("seller_lng"))
    joined = stg_sellers.join(centres, stg_sellers["seller_zip_code_prefix"] == centres["_zip"], "left")
    return joined.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "seller_lat", "seller_lng")


def dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products.select("product_id", "product_category_name", "product_category_name_en", *PRODUCT_MEASURES)
