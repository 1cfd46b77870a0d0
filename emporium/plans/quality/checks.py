"""Key and relationship checks on the raw tables and the staged models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timestamps import parse_lenient
from emporium.operators.counting import orphan_keys
from emporium.operators.dedup import surplus_rows

# Raw relationships, child table and column to parent table and column.
RAW_FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)

# Single-column raw keys checked for repeats.
RAW_PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("order_headers", "order_id"),
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("order_reviews", "review_id"),
)

# Relationships between staged models, child model and column to parent model and column.
STAGED_RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_payments", "order_id", "stg_orders", "order_id"),
    ("stg_reviews", "order_id", "stg_orders", "order_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_foreign_keys(tables: Mapping[str, DataFrame],
                       edges: Sequence[tuple[str, str, str, str]] = RAW_FOREIGN_KEYS) -> DataFrame:
    """Distinct orphan values per edge: non-null child values equal to no non-null parent value.
    Edges whose child or parent table is absent are skipped."""
    rows = []
    for child, ccol, parent, pcol in edges:
        if child not in tables or parent not in tables:
            continue
        orphans = orphan_keys(tables[child].select(ccol), ccol, tables[parent], pcol)
        rows.append(orphans.agg(F.count_distinct(ccol).alias("orphan_values")).select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            F.col("orphan_values").cast("long").alias("orphan_values")))
    if not rows:
        raise ValueError("no relationship has both of its tables")
    return union_all(rows)


def check_primary_keys(tables: Mapping[str, DataFrame],
                       keys: Sequence[tuple[str, str]] = RAW_PRIMARY_KEYS) -> DataFrame:
    """Row count and surplus rows (repeats of an earlier key value, null counting as a value)."""
    rows = []
    for table, column in keys:
        stats = tables[table].agg(F.count(F.lit(1)).alias("rows"), surplus_rows(tables[table], [column]).alias("surplus_rows"))
        rows.append(stats.select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                                 "rows", "surplus_rows", (F.col("surplus_rows") == 0).alias("is_unique")))
    return union_all(rows)


def check_composite_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows, surplus rows over the composite key (nulls equal), and whether it is unique."""
    stats = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), surplus_rows(df, columns).alias("surplus_rows"))
    return stats.select("rows", "surplus_rows", (F.col("surplus_rows") == 0).alias("is_unique"))


def check_relationship_rows(models: Mapping[str, DataFrame],
                            edges: Sequence[tuple[str, str, str, str]] = STAGED_RELATIONSHIPS) -> DataFrame:
    """Child rows whose non-null key has no parent, each repeat counted, per edge."""
    rows = []
    for child, ccol, parent, pcol in edges:
        orphans = orphan_keys(models[child].select(ccol), ccol, models[parent], pcol)
        rows.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_rows")).select(
            F.lit(child).alias("child_model"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_model"), "orphan_rows", (F.col("orphan_rows") == 0).alias("passed")))
    return union_all(rows)


def check_delivered_has_date(order_headers: DataFrame) -> DataFrame:
    """Orders marked 'delivered' without a customer delivery time."""
    o = order_headers
    return o.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()).select(
        "order_id", "customer_id", parse_lenient("order_purchase_timestamp").alias("purchased_at"))


def check_negative_payments(order_payments: DataFrame) -> DataFrame:
    """Raw payment lines below 0, which staging drops; NaN and null are not below 0."""
    return order_payments.where(F.col("payment_value") < 0).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


ORDER_STAGES = {
    "purchased": "order_purchase_timestamp", "approved": "order_approved_at",
    "delivered_to_carrier": "order_delivered_carrier_date", "delivered_to_customer": "order_delivered_customer_date",
}


def check_order_timeline(order_headers: DataFrame) -> DataFrame:
    """Orders whose stages run backwards: one row per order and pair of stages of which the later one
    has the earlier time. Missing and malformed times are not compared."""
    pairs = []
    for (earlier, first), (later, second) in combinations(ORDER_STAGES.items(), 2):
        start, end = parse_lenient(first), parse_lenient(second)
        pairs.append(F.when(end < start, F.struct(
            F.lit(earlier).alias("earlier_stage"), F.lit(later).alias("later_stage"),
            start.alias("earlier_stage_at"), end.alias("later_stage_at"))))
    return order_headers.select("order_id", "order_status", F.explode(F.array_compact(F.array(*pairs))).alias("pair")).select(
        "order_id", "order_status", "pair.*")
