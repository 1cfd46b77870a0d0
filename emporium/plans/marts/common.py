"""Definitions shared by the business marts.

A *sale* is an order whose status is neither 'canceled' nor 'unavailable'; most marts count only
sales dated inside the analysis window. *GMV* is the sum of item prices, without freight. A
*person* is a ``customer_unique_id``. An *order's score* is the mean score of its reviews, taken
at the order grain before any join, because an order may have several reviews.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_SALES = ("canceled", "unavailable")


@dataclass(frozen=True)
class AnalysisWindow:
    start: dt.date = dt.date(2017, 1, 1)
    end: dt.date = dt.date(2018, 8, 31)

    def contains(self, d: Column) -> Column:
        return d.between(F.lit(self.start), F.lit(self.end))

    @property
    def as_of(self) -> dt.date:
        """The default reference day for recency: the day after the window."""
        return self.end + dt.timedelta(days=1)

    @property
    def first_month_index(self) -> int:
        return self.start.year * 12 + self.start.month - 1

    @property
    def last_month_index(self) -> int:
        return self.end.year * 12 + self.end.month - 1

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


DEFAULT_WINDOW = AnalysisWindow()


def is_sale() -> Column:
    return ~F.col("order_status").isin(*NOT_SALES)


def sales(fct_orders: DataFrame, window: AnalysisWindow | None = DEFAULT_WINDOW, with_person: bool = False) -> DataFrame:
    """Sales, inside ``window`` unless it is None; optionally only those with a known person."""
    cond = is_sale()
    if window is not None:
        cond = cond & window.contains(F.col("order_date"))
    if with_person:
        cond = cond & F.col("customer_unique_id").isNotNull()
    return fct_orders.where(cond)


def order_scores(fct_reviews: DataFrame) -> DataFrame:
    """``order_id, order_score``: the mean review score of each reviewed order."""
    return (fct_reviews.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.avg("review_score").alias("order_score")))


def scored_sales(fct_orders: DataFrame, fct_reviews: DataFrame, window: AnalysisWindow | None = DEFAULT_WINDOW) -> DataFrame:
    """Sales with their ``order_score``, null without a review."""
    return sales(fct_orders, window).join(order_scores(fct_reviews), "order_id", "left")


def sale_items(sales_df: DataFrame, fct_order_items: DataFrame, order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Item rows of the given sales, repeats included, with chosen order columns attached."""
    orders = sales_df.select("order_id", *order_columns)
    return fct_order_items.join(orders, "order_id", "inner")


def month_spine(spark, window: AnalysisWindow) -> DataFrame:
    """``month_index, year_month`` for every calendar month of the window."""
    first, last = window.first_month_index, window.last_month_index
    idx = F.col("id").cast("int")
    return spark.range(first, last + 1).select(
        idx.alias("month_index"),
        F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int")).alias("year_month"))


def day_spine(spark, window: AnalysisWindow) -> DataFrame:
    """``date`` for every day of the window."""
    return spark.range(0, window.days).select(F.date_add(F.lit(window.start), F.col("id").cast("int")).alias("date"))
