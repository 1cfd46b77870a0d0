"""Ranks and running totals over a whole table without a single-task window.

A window ordered over all rows of a table (or of one large partition such as a month) runs in
one task. Here rows are first placed in order-preserving value buckets; each bucket's count and
total, summed over the buckets before it, give its offset; ranks and running totals inside a
bucket come from a window partitioned by bucket. The bucket table is small, so its own running
sums are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.joins import join_null_safe
from emporium.operators.quantiles import order_bucket


def rank_descending(df: DataFrame, partition: Sequence[str], value: str, tiebreak: str,
                    running_total: bool = False) -> DataFrame:
    """Adds ``rank`` (1 for the largest ``value`` in each ``partition`` group, ties by ``tiebreak``
    ascending with nulls last, no shared ranks) and, if asked, ``running_value``: the sum of
    ``value`` over this row and all better-ranked rows, exact for money values.
    """
    partition = list(partition)
    v = F.col(value)
    with_bucket = df.withColumn("_b", -order_bucket(v.cast("double")))
    totals = with_bucket.groupBy(*partition, "_b").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum(v.cast("decimal(38,2)")).alias("_bsum"))
    before = Window.partitionBy(*partition).orderBy(F.col("_b").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition, "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_sum_offset"),
    )
    joined = join_null_safe(with_bucket, offsets, partition + ["_b"])
    inside = Window.partitionBy(*partition, "_b").orderBy(v.desc(), F.col(tiebreak).asc_nulls_last())
    out = joined.withColumn("rank", (F.col("_rank_offset") + F.row_number().over(inside)).cast("long"))
    if running_total:
        running = inside.rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(
            "running_value",
            (F.col("_sum_offset") + F.sum(v.cast("decimal(38,2)")).over(running)).cast("double"))
    return out.drop("_b", "_rank_offset", "_sum_offset")
