"""The whole raw-data profile as one long table of findings.

Each finding is ``section, table_name, subject, metric, value, detail``: ``subject`` names the
column, value or key a number is about, ``value`` holds numbers and ``detail`` holds text such
as timestamps and category names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.profiling import profile
from emporium.plans.quality import checks
from emporium.plans.quality.checks import union_all


def findings(section: str, df: DataFrame, table: str | None = None, subject: str | None = None,
             table_col: str | None = None) -> DataFrame:
    """Unpivot the numeric columns of a profile result into finding rows; other columns are
    joined into ``detail``."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "decimal", "boolean") and f.name not in (subject, table_col)]
    text = [f.name for f in df.schema.fields if f.name not in numeric and f.name not in (subject, table_col)]
    base = df.select(
        F.col(table_col).alias("table_name") if table_col else F.lit(table).cast("string").alias("table_name"),
        F.col(subject).cast("string").alias("subject") if subject else F.lit(None).cast("string").alias("subject"),
        (F.concat_ws("; ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in text]) if text
         else F.lit(None).cast("string")).alias("detail"),
        *[F.col(c).cast("double").alias(c) for c in numeric])
    if not numeric:
        return base.select(F.lit(section).alias("section"), "table_name", "subject", F.lit("present").alias("metric"),
                           F.lit(None).cast("double").alias("value"), "detail")
    long = base.unpivot(["table_name", "subject", "detail"], numeric, "metric", "value")
    return long.select(F.lit(section).alias("section"), "table_name", "subject", "metric", "value", "detail")


def profile_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    o, p, r, pr, g, t = (tables["order_headers"], tables["order_payments"], tables["order_reviews"],
                         tables["products"], tables["geolocation"], tables["category_translation"])
    parts = [
        findings("quality", profile.profile_tables(tables), subject=None, table_col="table_name"),
        findings("quality", profile.profile_nulls(tables), subject="column_name", table_col="table_name"),
        findings("quality", profile.profile_duplicates(tables), table_col="table_name"),
        findings("time", profile.temporal_coverage(o), "order_headers"),
        findings("time", profile.orders_by_month(o), "order_headers", subject="year_month"),
        findings("orders", profile.status_distribution(o), "order_headers", subject="order_status"),
        findings("orders", profile.delivery_latency(o), "order_headers"),
        findings("keys", checks.check_foreign_keys(tables), subject="child_column", table_col="child_table"),
        findings("keys", checks.check_primary_keys(tables), subject="key_column", table_col="table_name"),
        findings("keys", checks.check_composite_key(tables["order_items"], ["order_id", "order_item_id"]), "order_items"),
        findings("payments", profile.payment_type_mix(p), "order_payments", subject="payment_type"),
        findings("payments", profile.installment_distribution(p), "order_payments", subject="payment_installments"),
        findings("payments", profile.payment_multiplicity(p), "order_payments"),
        findings("payments", profile.payment_value_stats(p), "order_payments"),
        findings("reviews", profile.review_score_distribution(r), "order_reviews", subject="review_score"),
        findings("reviews", profile.review_summary(r), "order_reviews"),
        findings("reviews", profile.review_response_time(r), "order_reviews"),
        findings("products", profile.category_coverage(pr), "products"),
        findings("products", profile.untranslated_categories(pr, t), "products", subject="product_category_name"),
        findings("products", profile.product_measure_nulls(pr), "products", subject="column_name"),
        findings("products", profile.top_categories(pr, t), "products", subject="product_category_name_english"),
        findings("places", profile.geolocation_profile(g), "geolocation"),
    ]
    return union_all(parts)
