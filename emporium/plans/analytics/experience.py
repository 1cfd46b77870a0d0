"""What buyers experience: each seller's record before a purchase, delivery promises per route, and
whether people come back after their first delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import percent, ratio
from emporium.functions.timestamps import SECONDS_PER_DAY, elapsed_seconds, parse_lenient
from emporium.operators.joins import join_null_safe
from emporium.operators.quantiles import exact_quantile_of_columns
from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, order_scores, sales
from emporium.plans.marts.delivery import LOW_SCORE, lateness_band

_RECORD = ("orders", "deliveries", "assessed", "late", "scores", "score_sum")


def seller_record_at_purchase(stg_orders: DataFrame, stg_order_items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Per order and seller, the seller's earlier orders, deliveries and review scores as they were
    known when the order was placed. What happens at that moment or later does not count.

    Purchases, deliveries and answered reviews are events that add to the seller's record; each order
    reads the record at its own moment. Running sums go by day first and within each day next, so a
    seller with a large share of all orders spans as many tasks as there are days.
    """
    answered = parse_lenient("review_answer_timestamp")
    first_answer = F.min(F.struct(answered.alias("at"), F.col("review_score").alias("score")))
    scores = (order_reviews.where(answered.isNotNull() & F.col("review_score").isNotNull())
              .groupBy("order_id").agg(first_answer.alias("review")))
    sold = stg_order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    orders = stg_orders.where(F.col("purchased_at").isNotNull()).select(
        "order_id", "purchased_at", "delivered_to_customer_at", "estimated_delivery_at")
    parts = sold.join(orders, "order_id").join(scores, "order_id", "left")

    bought, delivered, due = (F.col(c) for c in ("purchased_at", "delivered_to_customer_at", "estimated_delivery_at"))

    def event(at: Column, order_id: Column = F.lit(None), **adds: Column) -> Column:
        counts = [F.coalesce(adds.get(name, F.lit(0)), F.lit(0)).cast("long").alias(name) for name in _RECORD]
        # An order reads the record before the events of the same moment are added.
        return F.struct(at.alias("at"), order_id.isNull().alias("adds"), order_id.cast("string").alias("order_id"), *counts)

    # greatest() skips nulls, hence the conditions. An order counts from its purchase on, whatever its other times say.
    events = F.array_compact(F.array(
        event(bought, F.col("order_id")),
        event(bought, orders=F.lit(1)),
        F.when(delivered.isNotNull(), event(
            F.greatest(bought, delivered), deliveries=F.lit(1), assessed=due.isNotNull().cast("long"), late=(delivered > due).cast("long"))),
        F.when(F.col("review").isNotNull(), event(
            F.greatest(bought, F.col("review.at")), scores=F.lit(1), score_sum=F.col("review.score"))),
    ))
    moves = parts.select("seller_id", F.explode(events).alias("e")).select("seller_id", F.to_date("e.at").alias("day"), "e.*")
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = moves.groupBy("seller_id", "day").agg(*[F.sum(name).alias(name) for name in _RECORD]).select(
        "seller_id", "day", *[F.coalesce(F.sum(name).over(earlier_days), F.lit(0)).alias(f"_{name}") for name in _RECORD])
    same_day = Window.partitionBy("seller_id", "day").orderBy("at", "adds").rowsBetween(Window.unboundedPreceding, 0)
    known = moves.select("seller_id", "day", "order_id", *[F.sum(name).over(same_day).alias(name) for name in _RECORD])
    record = known.where(F.col("order_id").isNotNull()).join(per_day, ["seller_id", "day"])
    total = {name: F.col(name) + F.col(f"_{name}") for name in _RECORD}
    return record.select(
        "order_id", "seller_id", total["orders"].alias("prior_orders"), total["deliveries"].alias("prior_deliveries"),
        percent(total["late"], total["assessed"]).alias("prior_late_pct"), total["scores"].alias("prior_scores"),
        ratio(total["score_sum"], total["scores"]).alias("prior_mean_score"))


def delivery_promise_by_route(order_metrics: DataFrame, stg_order_items: DataFrame, stg_customers: DataFrame,
                              stg_sellers: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, kept: float = 0.95) -> DataFrame:
    """Per seller state and customer state: promised and actual days to deliver, and the shortest promise
    in whole days that would have held for a share of ``kept`` of the deliveries.

    An order counts once for each state that its items were sold from. An unknown state is a group of its own.
    """
    route = ["seller_state", "customer_state"]
    delivered = sales(order_metrics, window).where(
        F.col("delivered_to_customer_at").isNotNull() & F.col("estimated_delivery_at").isNotNull())
    days = {"_promised": "estimated_delivery_at", "_actual": "delivered_to_customer_at"}
    orders = delivered.select(
        "order_id", "customer_id", "is_late",
        *[(elapsed_seconds(end, "purchased_at").cast("double") / SECONDS_PER_DAY).alias(name) for name, end in days.items()])
    sold = stg_order_items.select("order_id", "seller_id").distinct()
    origins = sold.join(stg_sellers.select("seller_id", "seller_state"), "seller_id", "left").select("order_id", "seller_state").distinct()
    trips = orders.join(origins, "order_id").join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")

    medians = exact_quantile_of_columns(trips, route, {"median_promised_days": "_promised", "median_actual_days": "_actual"}, 0.5)
    # A delivery keeps a promise of so many whole days if its own days, rounded up, are no more.
    whole = trips.groupBy(*route, F.ceil("_actual").cast("int").alias("_days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_late").alias("_late"))
    so_far = Window.partitionBy(*route).orderBy("_days").rowsBetween(Window.unboundedPreceding, 0)
    running = whole.withColumn("_kept", F.sum("_n").over(so_far)).withColumn("_all", F.sum("_n").over(Window.partitionBy(*route)))
    enough = F.col("_kept") >= F.col("_all") * F.lit(str(kept)).cast("decimal(6,5)")
    stats = running.groupBy(*route).agg(
        F.sum("_n").alias("deliveries"), F.sum("_late").alias("_late"), F.min(F.when(enough, F.col("_days"))).alias("safe_promise_days"))
    return join_null_safe(stats, medians, route).select(
        *route, "deliveries", "median_promised_days", "median_actual_days", percent("_late", "deliveries").alias("late_pct"),
        "safe_promise_days")


def retention_by_first_delivery(fct_orders: DataFrame, fct_reviews: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW,
                                follow_days: int = 180) -> DataFrame:
    """Buyers by how late their first order arrived and whether they scored it low, with how many of
    them bought again on a later day within ``follow_days``.

    Only people whose first sale leaves that many days in the window are counted, so all are followed
    equally long. Sales are reduced to one row per person and day before people are compared.
    """
    person = "customer_unique_id"
    first = F.min(F.struct("purchased_at", "order_id", lateness_band().alias("band"))).alias("first")
    dated = sales(fct_orders, None, with_person=True).where(F.col("purchased_at").isNotNull())
    days = dated.groupBy(person, "order_date").agg(first)
    in_time = Window.partitionBy(person).orderBy("order_date")
    firsts = days.select(
        "order_date", "first.order_id", "first.band", F.row_number().over(in_time).alias("_number"),
        F.lead("order_date").over(in_time).alias("_next")).where("_number = 1")
    followed = firsts.where(window.contains(F.col("order_date")) & (F.date_add("order_date", follow_days) <= F.lit(window.end)))
    scored = followed.join(order_scores(fct_reviews), "order_id", "left")
    returned = F.col("_next") <= F.date_add("order_date", follow_days)
    return scored.groupBy("band", (F.col("order_score") <= LOW_SCORE).alias("low_score")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(returned).alias("returned")).select(
        "band", "low_score", "buyers", "returned", percent("returned", "buyers").alias("return_pct"))
