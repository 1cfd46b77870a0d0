"""The sixteen warehouse models wired to one set of raw tables.

Each model is built on first use and kept as a lazy DataFrame, so a mart that reads
``fct_orders`` and ``fct_order_items`` plans both from the same raw scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from emporium.functions.geo import COUNTRY_BOX, Box
from emporium.plans.warehouse import dimensions, facts, staging
from emporium.plans.warehouse.dimensions import DEFAULT_CALENDAR
from emporium.plans.warehouse.staging import DEFAULT_CATEGORY_OVERRIDES
from emporium.sources.raw import RawTables

STAGING_MODELS = ("stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_customers",
                  "stg_sellers", "stg_products", "stg_geolocation")
DIMENSION_MODELS = ("dim_dates", "dim_customers", "dim_sellers", "dim_products")
FACT_MODELS = ("fct_orders", "fct_order_items", "fct_payments", "fct_reviews")


class Warehouse:
    def __init__(self, raw: RawTables, calendar: tuple[dt.date, dt.date] = DEFAULT_CALENDAR,
                 box: Box = COUNTRY_BOX, overrides: Mapping[str, str] = DEFAULT_CATEGORY_OVERRIDES):
        self.raw = raw
        self.spark = raw.spark
        self.calendar = calendar
        self.box = box
        self.overrides = dict(overrides)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.items)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw.payments)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw.reviews)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products, self.raw.translation, self.overrides)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.geolocation, self.box)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark, *self.calendar)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_customers, self.stg_orders)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.stg_sellers, self.stg_geolocation)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(self.stg_orders, self.stg_order_items, self.stg_customers)

    @cached_property
    def order_metrics(self) -> DataFrame:
        """``fct_orders`` without ``customer_unique_id``, which spares the join to customers."""
        return facts.order_metrics(self.stg_orders, self.stg_order_items)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return facts.fct_order_items(self.stg_order_items)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return facts.fct_payments(self.stg_payments)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return facts.fct_reviews(self.stg_reviews)
