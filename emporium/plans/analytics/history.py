"""State over time: where people lived, and which orders were open at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.sequencing import sequence_in_groups
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, day_spine, is_sale


def customer_address_history(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Each person's addresses over time: one row per run of consecutive orders with the same ZIP prefix.

    Orders are numbered per person in a range-partitioned sequence, so a person with very many orders
    spans several tasks. An order starts a period if the one before it has another prefix. A row behind
    each person's last order ends their last period, and every period is joined to the next by its number.
    """
    person = "customer_unique_id"
    dated = stg_orders.where(F.col("purchased_at").isNotNull()).select("order_id", "customer_id", "purchased_at")
    orders = dated.join(stg_customers.where(F.col(person).isNotNull()), "customer_id").drop("customer_id")
    in_time = [F.col("purchased_at").asc(), F.col("order_id").asc()]
    numbered = sequence_in_groups(orders, person, in_time, ["customer_zip_code_prefix"]).withColumnRenamed("position", "number")
    moved = ~F.col("customer_zip_code_prefix").eqNullSafe(F.col("previous_customer_zip_code_prefix"))
    address = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    starts = numbered.where((F.col("number") == 1) | moved).select(person, "number", *address, F.col("purchased_at").alias("valid_from"))
    ends = numbered.groupBy(person).agg((F.max("number") + 1).alias("number"))
    periods = sequence_in_groups(starts.unionByName(ends, allowMissingColumns=True), person, [F.col("number").asc()], ["number"])
    later = periods.where("position > 1").select(
        person, (F.col("position") - 1).alias("position"), F.col("number").alias("_until"), F.col("valid_from").alias("valid_to"))
    return periods.join(later, [person, "position"]).select(
        person, F.col("position").alias("period"), *address, "valid_from", "valid_to",
        (F.col("_until") - F.col("number")).cast("long").alias("orders"))


def open_orders_daily(spark: SparkSession, stg_orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Orders open, in transit and overdue at the midnight that ends each day of the window.

    Every order adds one on the day it enters a state and takes one away on the day of its delivery.
    The sums per day are few, and a running total over them gives the states, without a join of orders
    with all the days that they were open. Delivered orders without a delivery time are left out.
    """
    known = is_sale() & F.col("purchased_at").isNotNull() & (
        (F.col("order_status") != "delivered") | F.col("delivered_to_customer_at").isNotNull())
    days = {"open_orders": "purchased_at", "in_transit": "delivered_to_carrier_at", "overdue": "estimated_delivery_at"}
    end = F.to_date("delivered_to_customer_at")
    changes = []
    for state, column in days.items():
        # An order is in no state before its purchase; greatest() would skip a null time.
        start = F.when(F.col(column).isNotNull(), F.to_date(F.greatest("purchased_at", column)))
        entered = start.isNotNull() & (end.isNull() | (start < end))
        for date, step in ((start, 1), (end, -1)):
            counts = [F.lit(step if name == state else 0).alias(name) for name in days]
            changes.append(F.when(entered & date.isNotNull(), F.struct(date.alias("date"), *counts)))
    moves = stg_orders.where(known).select(F.explode(F.array_compact(F.array(*changes))).alias("c")).select("c.*")
    first = F.lit(window.start)
    per_day = moves.where(F.col("date") <= F.lit(window.end)).groupBy(F.greatest("date", first).alias("date")).agg(
        *[F.sum(name).alias(name) for name in days])
    # The window has a fixed number of days, whatever the number of orders.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return day_spine(spark, window).join(per_day, "date", "left").select(
        "date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name) for name in days])
