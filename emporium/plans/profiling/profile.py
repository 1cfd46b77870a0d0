"""Profile of the raw tables: quality, time coverage, payments, reviews, products and places.

Every profile reads the raw tables with lenient timestamp parsing, so it sees the duplicates and
bad rows that staging removes. Column statistics of one table share one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from emporium.functions.calendar import year_month
from emporium.functions.columns import is_missing
from emporium.functions.geo import COUNTRY_BOX, Box
from emporium.functions.numeric import percent, percent_even
from emporium.functions.timestamps import elapsed_days_floor, parse_lenient
from emporium.operators.counting import add_position, value_counts
from emporium.operators.dedup import surplus_rows, surplus_rows_table
from emporium.operators.histogram import equal_width_histogram
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.quality.checks import union_all
from emporium.plans.warehouse.staging import PRODUCT_MEASURES
from emporium.session import checkpointed
from emporium.sources.raw import with_lenient_timestamps

NULL_SHARE_THRESHOLD = 5.0


def _null_test(df: DataFrame, column: str):
    """Null, or NaN in a floating column."""
    dtype = df.schema[column].dataType
    return is_missing(column) if isinstance(dtype, (DoubleType, FloatType)) else F.col(column).isNull()


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """Long table ``table_name, column_name, null_count, rows`` for every column, one scan."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_null_test(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)", "_rows AS rows").select(
        F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("long").alias("null_count"),
        F.col("rows").cast("long").alias("rows"))


def _lenient(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: with_lenient_timestamps(df, name) for name, df in tables.items()}


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns with nulls: count, percent to 2 places (half to even), and a flag above 5%."""
    long = union_all([null_counts(n, df) for n, df in _lenient(tables).items()])
    pct = percent_even("null_count", "rows", 2)
    return long.where(F.col("null_count") > 0).select(
        "table_name", "column_name", "null_count", pct.alias("null_pct"),
        (pct > NULL_SHARE_THRESHOLD).alias("above_threshold"))


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that fully repeat an earlier row, per table, with their percent to 2 places."""
    parts = []
    for name, df in _lenient(tables).items():
        stats = df.agg(F.count(F.lit(1)).alias("rows"), surplus_rows(df, df.columns).alias("duplicate_rows"))
        parts.append(stats.select(F.lit(name).alias("table_name"), "duplicate_rows",
                                  percent_even("duplicate_rows", "rows", 2).alias("duplicate_pct")))
    return union_all(parts)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, columns holding nulls, fully duplicated rows."""
    parts = []
    for name, df in _lenient(tables).items():
        nulls = null_counts(name, df).agg(
            F.max("rows").alias("row_count"), F.count_if(F.col("null_count") > 0).cast("int").alias("null_columns"))
        dups = surplus_rows_table(df, df.columns).scalar()
        parts.append(nulls.select(
            F.lit(name).alias("table_name"), F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"), "null_columns",
            dups.alias("duplicate_rows")))
    return union_all(parts)


def temporal_coverage(order_headers: DataFrame) -> DataFrame:
    ts = parse_lenient("order_purchase_timestamp")
    stats = order_headers.select(ts.alias("t")).agg(
        F.min("t").alias("min_purchase"), F.max("t").alias("max_purchase"),
        F.count_if(F.col("t").isNull()).cast("long").alias("null_purchases"))
    return stats.select("min_purchase", "max_purchase", "null_purchases",
                        elapsed_days_floor("max_purchase", "min_purchase").alias("span_days"))


def orders_by_month(order_headers: DataFrame) -> DataFrame:
    ts = parse_lenient("order_purchase_timestamp")
    return (order_headers.select(ts.alias("t")).where(F.col("t").isNotNull())
            .groupBy(year_month("t").alias("year_month")).agg(F.count(F.lit(1)).alias("orders")))


def status_distribution(order_headers: DataFrame) -> DataFrame:
    return value_counts(order_headers, "order_status", "orders")


def delivery_latency(order_headers: DataFrame) -> DataFrame:
    """Delivered orders with both times: count, median, p95 and max whole days (rounded down),
    and orders at least one full day past their estimate."""
    purchased = parse_lenient("order_purchase_timestamp")
    delivered = parse_lenient("order_delivered_customer_date")
    estimate = parse_lenient("order_estimated_delivery_date")
    rows = (order_headers.where(F.col("order_status") == "delivered")
            .select(elapsed_days_floor(delivered, purchased).alias("days"),
                    elapsed_days_floor(delivered, estimate).alias("late_days"))
            .where(F.col("days").isNotNull()))
    q = exact_quantiles(rows, [], "days", {"median_days": 0.5, "p95_days": 0.95})
    stats = rows.agg(F.count(F.lit(1)).alias("delivered_orders"), F.max("days").alias("max_days"),
                     F.count_if(F.col("late_days") > 0).cast("long").alias("late_orders"))
    qs = q.select(F.struct("median_days", "p95_days")).scalar()
    return stats.select(
        "delivered_orders", qs.getField("median_days").alias("median_days"),
        qs.getField("p95_days").alias("p95_days"), "max_days", "late_orders",
        percent("late_orders", "delivered_orders").alias("late_pct"))


def payment_type_mix(order_payments: DataFrame) -> DataFrame:
    return value_counts(order_payments, "payment_type", "lines")


def installment_distribution(order_payments: DataFrame, smallest: int = 12) -> DataFrame:
    """Line counts for the smallest distinct instalment values, not the most frequent."""
    counts = (order_payments.where(F.col("payment_installments").isNotNull())
              .groupBy("payment_installments").agg(F.count(F.lit(1)).alias("lines"))
              .orderBy("payment_installments").limit(smallest))
    return add_position(counts, [F.col("payment_installments")])


def payment_multiplicity(order_payments: DataFrame) -> DataFrame:
    per_order = order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_order.agg(F.count_if(F.col("lines") == 1).cast("long").alias("orders_single_line"),
                         F.count_if(F.col("lines") >= 2).cast("long").alias("orders_multi_line"))


def payment_value_stats(order_payments: DataFrame) -> DataFrame:
    values = order_payments.select("payment_value").where(~is_missing("payment_value"))
    q = exact_quantiles(values, [], "payment_value", {"median_value": 0.5, "p95_value": 0.95})
    stats = values.agg(F.min("payment_value").alias("min_value"), F.max("payment_value").alias("max_value"),
                       F.count_if(F.col("payment_value") <= 0).cast("long").alias("non_positive"))
    qs = q.select(F.struct("median_value", "p95_value")).scalar()
    return stats.select("min_value", qs.getField("median_value").alias("median_value"),
                        qs.getField("p95_value").alias("p95_value"), "max_value", "non_positive")


def review_score_distribution(order_reviews: DataFrame) -> DataFrame:
    counts = value_counts(order_reviews, "review_score", "reviews")
    return add_position(counts, [F.col("review_score")])


def review_summary(order_reviews: DataFrame) -> DataFrame:
    r = order_reviews
    return r.agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"),
                 surplus_rows(r, ["review_id"]).alias("surplus_review_ids"))


def review_response_time(order_reviews: DataFrame) -> DataFrame:
    days = elapsed_days_floor(parse_lenient("review_answer_timestamp"), parse_lenient("review_creation_date"))
    answered = order_reviews.select(days.alias("days")).where(F.col("days").isNotNull())
    q = exact_quantiles(answered, [], "days", {"median_days": 0.5, "p95_days": 0.95})
    stats = answered.agg(F.count(F.lit(1)).alias("answered"),
                         F.count_if(F.col("days") < 0).cast("long").alias("negative_responses"))
    qs = q.select(F.struct("median_days", "p95_days")).scalar()
    return stats.select("answered", qs.getField("median_days").alias("median_days"),
                        qs.getField("p95_days").alias("p95_days"), "negative_responses")


def category_coverage(products: DataFrame) -> DataFrame:
    stats = products.agg(F.count_distinct("product_category_name").alias("distinct_categories"),
                         F.count_if(F.col("product_category_name").isNull()).cast("long").alias("products_without_category"),
                         F.count(F.lit(1)).alias("_rows"))
    return stats.select("distinct_categories", "products_without_category",
                        percent("products_without_category", "_rows").alias("pct_without_category"))


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    names = products.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    known = translation.select(F.col("product_category_name").alias("_known")).where(F.col("_known").isNotNull())
    missing = names.join(known, names["product_category_name"] == known["_known"], "left_anti")
    return add_position(missing, [F.col("product_category_name")])


def product_measure_nulls(products: DataFrame) -> DataFrame:
    long = null_counts("products", products.select(*PRODUCT_MEASURES))
    return long.select("column_name", "null_count", percent("null_count", "rows").alias("null_pct"))


def geolocation_profile(geolocation: DataFrame, box: Box = COUNTRY_BOX) -> DataFrame:
    g = geolocation
    return g.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("geolocation_zip_code_prefix").alias("distinct_zips"),
        surplus_rows(g, ["geolocation_zip_code_prefix"]).alias("surplus_zip_rows"),
        F.count_if(box.outside("geolocation_lat", "geolocation_lng")).cast("long").alias("outside_box"))


def payment_histogram(spark: SparkSession, order_payments: DataFrame, bins: int = 50) -> DataFrame:
    """Payment values from 0 to their 99th percentile (taken before filtering), in equal bins.

    The payments are read once, into a stored table with the lines per distinct value. The percentile,
    the range and the bins all come from that table.
    """
    values = order_payments.where(~is_missing("payment_value")).groupBy("payment_value")
    counts = checkpointed(values.agg(F.count(F.lit(1)).alias("lines")))
    top = exact_quantiles(counts, [], "payment_value", {"p99": 0.99}, weight="lines").first()["p99"]
    kept = counts.where(F.col("payment_value").between(0, F.lit(top).cast("double")))
    return equal_width_histogram(spark, kept, "payment_value", bins, "lines", weight="lines")


def delivery_histogram(spark: SparkSession, order_headers: DataFrame, bins: int = 45, max_days: int = 90) -> DataFrame:
    """Whole days to deliver (rounded down, any status) from 0 to 90 in equal bins, with the
    median of all durations before that filter."""
    days = elapsed_days_floor(parse_lenient("order_delivered_customer_date"), parse_lenient("order_purchase_timestamp"))
    durations = order_headers.select(days.alias("days")).where(F.col("days").isNotNull())
    median_all = exact_quantiles(durations, [], "days", {"m": 0.5}).scalar()
    kept = durations.where(F.col("days").between(0, max_days))
    return equal_width_histogram(spark, kept, "days", bins, "orders").withColumn("median_all_days", median_all)


def null_matrix(spark: SparkSession, tables: Mapping[str, DataFrame], exclude: tuple[str, ...] = ("geolocation",)) -> DataFrame:
    """Table-by-column null percent to 1 place (half to even) for the tables with nulls and the
    column names that are above 0 somewhere; 0 where a table lacks the column."""
    chosen = {n: df for n, df in _lenient(tables).items() if n not in exclude}
    long = union_all([null_counts(n, df) for n, df in chosen.items()]).withColumn(
        "null_pct", percent_even("null_count", "rows", 1))
    names = sorted({c for df in chosen.values() for c in df.columns})
    # The grid of table and column names comes from the schemas, not from the rows.
    grid = spark.createDataFrame([(t, c) for t in chosen for c in names], "table_name string, column_name string")
    kept_names = long.groupBy("column_name").agg(F.max("null_pct").alias("_top")).where(F.col("_top") > 0).select("column_name")
    kept_tables = long.groupBy("table_name").agg(F.sum("null_count").alias("_cells")).where(F.col("_cells") > 0).select("table_name")
    cells = grid.join(kept_names, "column_name", "left_semi").join(kept_tables, "table_name", "left_semi")
    return cells.join(long.select("table_name", "column_name", "null_pct"), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce(F.col("null_pct"), F.lit(0.0)).alias("null_pct"))


def top_categories(products: DataFrame, translation: DataFrame, k: int = 10) -> DataFrame:
    """The k English categories with the most products, from the lookup alone; ties by name."""
    lookup = translation.select(F.col("product_category_name").alias("_name"), "product_category_name_english")
    named = products.join(F.broadcast(lookup), products["product_category_name"] == lookup["_name"], "inner")
    counts = (named.where(F.col("product_category_name_english").isNotNull())
              .groupBy("product_category_name_english").agg(F.count(F.lit(1)).alias("products")))
    top = counts.orderBy(F.col("products").desc(), F.col("product_category_name_english")).limit(k)
    return add_position(top, [F.col("products").desc(), F.col("product_category_name_english")])
