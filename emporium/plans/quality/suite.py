"""The declared column assertions, evaluated together.

There are 96 rules: 76 not-null, 16 unique and 4 accepted-values rules over 8 raw tables and the
16 warehouse models. A failing rule is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.plans.quality.checks import union_all
from emporium.session import run_dir

ORDER_STATUSES = ("approved", "canceled", "created", "delivered", "invoiced", "processing", "shipped", "unavailable")
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Per table: not-null columns, unique columns, and accepted-value sets.
RULES: dict[str, dict] = {
    "order_headers": {"not_null": ("order_id", "customer_id", "order_status"), "unique": ("order_id",),
                      "accepted": {"order_status": ORDER_STATUSES}},
    "order_items": {"not_null": ("order_id", "order_item_id")},
    "order_payments": {"not_null": ("order_id",)},
    "order_reviews": {"not_null": ("order_id",)},
    "customers": {"not_null": ("customer_id", "customer_unique_id"), "unique": ("customer_id",)},
    "sellers": {"not_null": ("seller_id",), "unique": ("seller_id",)},
    "products": {"not_null": ("product_id",), "unique": ("product_id",)},
    "category_translation": {"not_null": ("product_category_name",)},
    "stg_orders": {"not_null": ("order_id", "customer_id", "order_status", "purchased_at"), "unique": ("order_id",),
                   "accepted": {"order_status": ORDER_STATUSES}},
    "stg_order_items": {"not_null": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")},
    "stg_payments": {"not_null": ("order_id", "payment_sequential", "payment_type", "payment_value"),
                     "accepted": {"payment_type": PAYMENT_TYPES}},
    "stg_reviews": {"not_null": ("review_id", "order_id", "review_score"), "unique": ("review_id",),
                    "accepted": {"review_score": REVIEW_SCORES}},
    "stg_customers": {"not_null": ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state"),
                      "unique": ("customer_id",)},
    "stg_sellers": {"not_null": ("seller_id", "seller_zip_code_prefix", "seller_state"), "unique": ("seller_id",)},
    "stg_products": {"not_null": ("product_id", "product_category_name", "product_category_name_en"),
                     "unique": ("product_id",)},
    "stg_geolocation": {"not_null": ("zip_code_prefix", "lat", "lng"), "unique": ("zip_code_prefix",)},
    "dim_dates": {"not_null": ("date", "year", "month", "quarter", "is_weekend", "is_weekday"), "unique": ("date",)},
    "dim_customers": {"not_null": ("customer_unique_id", "customer_id", "customer_state", "first_order_date"),
                      "unique": ("customer_unique_id",)},
    "dim_sellers": {"not_null": ("seller_id", "seller_state"), "unique": ("seller_id",)},
    "dim_products": {"not_null": ("product_id", "product_category_name_en"), "unique": ("product_id",)},
    "fct_orders": {"not_null": ("order_id", "customer_id", "customer_unique_id", "order_status", "purchased_at",
                                "order_value", "item_count"), "unique": ("order_id",)},
    "fct_order_items": {"not_null": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")},
    "fct_payments": {"not_null": ("order_id", "payment_sequential", "payment_type", "payment_value")},
    "fct_reviews": {"not_null": ("review_id", "order_id", "review_score"), "unique": ("review_id",)},
}


def rule_count(rules: Mapping[str, dict] = RULES) -> int:
    return sum(len(r.get("not_null", ())) + len(r.get("unique", ())) + len(r.get("accepted", {})) for r in rules.values())


def _repeated_values(df: DataFrame, column: str) -> DataFrame:
    """How many non-null values occur twice or more."""
    groups = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return groups.where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("failures"))


def _outside_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """How many distinct non-null values are not accepted."""
    outside = df.where(_is_outside(column, accepted)).select(column).distinct()
    return outside.agg(F.count(F.lit(1)).alias("failures"))


def _is_outside(column: str, accepted: Sequence) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*accepted)


def _write_counting(spark: SparkSession, df: DataFrame, not_null: Sequence[str], accepted: Mapping[str, Sequence],
                    kept: Sequence[str], path: str) -> list[int]:
    """Build a table once: write its columns ``kept`` and count on the way the nulls of the columns
    ``not_null``, then the rows with a value that is not ``accepted``. The counts are part of the writing
    tasks, and Spark adds each part's up once, however often a task was started."""
    seen = Observation()
    columns = list(dict.fromkeys([*not_null, *kept]))
    wrong = [F.col(c).isNull() for c in not_null] + [_is_outside(c, values) for c, values in accepted.items()]
    counts = [F.count_if(rows).alias(f"n{i}") for i, rows in enumerate(wrong)]
    counted = df.select(columns).observe(seen, F.count(F.lit(1)).alias("rows"), *counts)
    if kept:
        counted.select(*kept).write.parquet(path)
    else:
        counted.write.format("noop").mode("overwrite").save()
    found = seen.get
    return [found[f"n{i}"] for i in range(len(wrong))]


def run_quality_suite(tables: Mapping[str, DataFrame], rules: Mapping[str, dict] = RULES,
                      only: Sequence[str] | None = None, workers: int = 4) -> DataFrame:
    """One row per rule: ``table_name, column_name, rule, failures, passed``.

    Every table is built once, whatever the number of its rules: nulls are counted while the few columns
    that the other rules need are written to a working folder, and those rules read that copy. Where every
    value is accepted, as is usual, this shows while writing, and nothing is read again.
    """
    chosen = {name: spec for name, spec in rules.items() if only is None or name in only}
    spark = next(iter(tables.values())).sparkSession
    folder = run_dir(spark, "quality-suite")
    kept = {name: list(dict.fromkeys([*spec.get("unique", ()), *spec.get("accepted", {})])) for name, spec in chosen.items()}

    def check(name: str) -> list[int]:
        spec = chosen[name]
        return _write_counting(spark, tables[name], spec.get("not_null", ()), spec.get("accepted", {}), kept[name], f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=workers) as pool:
        wrong = dict(zip(chosen, pool.map(check, chosen)))
    counted, unaccepted = [], set()
    for name, spec in chosen.items():
        not_null = spec.get("not_null", ())
        counted += [(name, column, "not_null", rows) for column, rows in zip(not_null, wrong[name])]
        for column, rows in zip(spec.get("accepted", {}), wrong[name][len(not_null):]):
            if rows:
                unaccepted.add((name, column))
            else:
                counted.append((name, column, "accepted_values", 0))
    parts = [spark.createDataFrame(counted, "table_name string, column_name string, rule string, failures long")]
    for name, spec in chosen.items():
        if not spec.get("unique") and not any(table == name for table, _ in unaccepted):
            continue
        copy = spark.read.schema(tables[name].select(*kept[name]).schema).parquet(f"{folder}/{name}")
        found = [(column, "unique", _repeated_values(copy, column)) for column in spec.get("unique", ())]
        found += [(column, "accepted_values", _outside_values(copy, column, values))
                  for column, values in spec.get("accepted", {}).items() if (name, column) in unaccepted]
        parts += [failures.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                                  F.lit(rule).alias("rule"), "failures") for column, rule, failures in found]
    return union_all(parts).withColumn("passed", F.col("failures") == 0)
