"""Streaming jobs over arriving order and review rows.

Each job reads its source folder with Structured Streaming, keeps its progress in a checkpoint
folder, and writes its result so that a restart from the checkpoint neither loses nor repeats
rows. ``run_available`` processes what has arrived and stops, which suits scheduled runs; the
same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from emporium.functions.numeric import MONEY, money
from emporium.functions.timestamps import elapsed_days, parse_strict
from emporium.operators.dedup import keep_first
from emporium.plans.marts.common import NOT_SALES
from emporium.plans.warehouse import staging
from emporium.plans.warehouse.facts import delivery_metrics
from emporium.plans.warehouse.staging import review_latest_order
from emporium.sources.changes import ChangeTable
from emporium.sources.keyed import KeyedTable
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.tables import TableStore


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving in a folder, oldest files first.

    ``source`` is ``folder`` or ``folder::pattern``; the pattern picks the file names of one
    table among others landing in the same folder. A folder name may hold wildcards. It must exist.
    """
    folder, _, pattern = source.partition("::")
    spark.read.schema(schema).parquet(folder)  # fails if nothing is there
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every row that has arrived, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Daily sales --------------------------------------------------------------------------------

def daily_sales_updates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase date: orders, sales and GMV, as a stateful aggregation over arriving order
    rows joined to the static item totals. No watermark: a late row still updates its day, and
    the state holds one row per day."""
    gmv = items.groupBy("order_id").agg(F.sum(F.col("price").cast(MONEY)).alias("_gmv"))
    o = orders.select("order_id", "order_status",
                      F.to_date(parse_strict("order_purchase_timestamp", "order_purchase_timestamp")).alias("order_date"))
    joined = o.join(gmv, "order_id", "left")
    sale = ~F.col("order_status").isin(*NOT_SALES)
    return joined.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(sale).alias("sales"),
        F.sum(F.when(sale, F.coalesce(F.col("_gmv"), F.lit(0).cast(MONEY)))).alias("_gmv"))


def stream_daily_sales(spark: SparkSession, orders_path: str, items: DataFrame, store: TableStore, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Keep the per-day table current: after each micro-batch the complete per-day result
    (bounded by the number of days) replaces the stored table in one commit."""
    updates = daily_sales_updates(read_stream(spark, orders_path, RAW_SCHEMAS["order_headers"], files_per_batch), items)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        store.replace("daily_sales", batch.where(F.col("order_date").isNotNull()).select(
            "order_date", F.col("orders").cast("long").alias("orders"), F.col("sales").cast("long").alias("sales"),
            F.coalesce(F.col("_gmv"), F.lit(0).cast(MONEY)).cast("double").alias("gmv")))

    run_available(updates.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read("daily_sales")


# Latest reviews -----------------------------------------------------------------------------

REVIEW_TABLE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "review_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "order_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "review_score", "type": "long", "nullable": True, "metadata": {}},
    {"name": "review_created_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
    {"name": "review_answered_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
]})


def latest_review_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per review id (null ids as one key) the row that staging keeps; independent of arrival
    order, and re-applying rows changes nothing."""
    return keep_first(old.unionByName(new), ["review_id"], review_latest_order())


def stream_latest_reviews(spark: SparkSession, reviews_path: str, table: KeyedTable, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Upsert each micro-batch of review rows into the review table by review id."""
    parsed = read_stream(spark, reviews_path, RAW_SCHEMAS["order_reviews"], files_per_batch).select(
        "review_id", "order_id", "review_score",
        parse_strict("review_creation_date", "review_creation_date").alias("review_created_at"),
        parse_strict("review_answer_timestamp", "review_answer_timestamp").alias("review_answered_at"))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        table.upsert(batch, latest_review_rows)

    run_available(parsed.writeStream.foreachBatch(upsert), checkpoint)
    return table.read().withColumn("response_days", elapsed_days("review_answered_at", "review_created_at"))


# Late delivery alerts -----------------------------------------------------------------------

def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    o = staging.stg_orders(orders)
    return o.where(F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).select(
        "order_id", "customer_id", "delivered_to_customer_at", "estimated_delivery_at",
        elapsed_days("delivered_to_customer_at", "estimated_delivery_at").alias("days_late"))


def stream_late_delivery_alerts(spark: SparkSession, orders_path: str, alerts_path: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Append one alert per late order to a Parquet table. The file sink records each committed
    batch in its own log, so a restarted query never writes a batch twice, and readers see only
    committed files."""
    alerts = late_delivery_alerts(read_stream(spark, orders_path, RAW_SCHEMAS["order_headers"], files_per_batch))
    run_available(alerts.writeStream.format("parquet").option("path", alerts_path).outputMode("append"), checkpoint)
    return spark.read.parquet(alerts_path)


# Incremental order fact ---------------------------------------------------------------------

FACT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in (
        ("order_id", "string"), ("customer_unique_id", "string"), ("order_status", "string"),
        ("order_value", "double"), ("freight_value", "double"), ("item_count", "long"),
        ("days_to_deliver", "integer"), ("days_late", "integer"), ("is_late", "boolean"), ("order_date", "date"))]})


def running_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order the order's own row and the exact sums over its items, from arriving rows of both kinds.

    On streams Spark keeps one row of sums per order as state, and each batch gives only the orders it
    touched, with their totals so far: earlier items are never read again. Items may arrive before their
    order; there is no deadline for either. An order without its own row yet has a null ``o``.
    """
    staged = staging.stg_orders(orders)
    order = F.struct(*[F.col(c) for c in staged.columns])
    kind = staged.select(order.alias("o")).schema["o"].dataType
    nothing = F.lit(None).cast(MONEY)
    arrivals = staged.select("order_id", order.alias("o"), nothing.alias("value"), nothing.alias("freight"), F.lit(0).alias("items")).unionByName(
        items.select("order_id", F.lit(None).cast(kind).alias("o"), money("price").alias("value"),
                     money("freight_value").alias("freight"), F.lit(1).alias("items")))
    return arrivals.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("o").alias("o"), F.sum("value").alias("order_value"), F.sum("freight").alias("freight_value"),
        F.sum("items").alias("item_count"))


def upsert_fct_orders(spark: SparkSession, orders_path: str, items_path: str, customers: DataFrame, fact: ChangeTable,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the order fact current from arriving orders and items: each batch adds the fact rows of the
    orders it touched. A batch repeated after a stop finds the same state and writes the same rows.

    The state grows with the number of orders. On a cluster keep it on disk with Spark's RocksDB store
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    orders = read_stream(spark, orders_path, RAW_SCHEMAS["order_headers"], files_per_batch)
    items = read_stream(spark, items_path, RAW_SCHEMAS["order_items"], files_per_batch)

    def add(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("o").isNotNull()).select("o.*", "order_value", "freight_value", "item_count")
        people = customers.select("customer_id", "customer_unique_id")
        fact.append(delivery_metrics(known).join(people, "customer_id", "left"), batch_id)

    run_available(running_orders(orders, items).writeStream.outputMode("update").foreachBatch(add), checkpoint)
    fact.merge()
    return fact.read()
