"""Position and previous row within groups, with large groups split across tasks.

A window partitioned by group puts each whole group in one task. Here rows are range
partitioned on (group, order), so a group holding a large share of all rows spans several
partitions of similar size. Positions and previous rows are computed per partition, and the
rows at partition edges are fixed up from a table with one row per partition: how many rows of
the edge group earlier partitions hold, and the last of them. The range-partitioned rows are
checkpointed first, because range bounds drawn from a sample could differ between two
evaluations of the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpointed


def _null_first_key(group: str) -> Column:
    return F.struct(F.col(group).isNotNull().alias("present"), F.col(group).alias("value"))


def sequence_in_groups(df: DataFrame, group: str, order: Sequence[Column], carry: Sequence[str],
                       partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (1 for the first row of its group under ``order``) and, for each column
    in ``carry``, ``previous_<column>``: its value in the group's previous row (null for the
    first). Null groups form one group. ``order`` must order the rows of a group totally."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds come from a sample of the input, so the partition numbers are fixed once
    # by a checkpoint; every later use then sees the same assignment.
    ranged = checkpointed(df.repartitionByRange(parts, F.col(group).asc_nulls_first(), *order)
                          .withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", group).orderBy(*order)
    local = ranged.withColumn("_n", F.row_number().over(local_w))
    for c in carry:
        local = local.withColumn(f"_prev_{c}", F.lag(c).over(local_w))

    # One row per partition: its first and last group.
    bounds = local.groupBy("_pid").agg(F.min(_null_first_key(group)).getField("value").alias("_first_g"),
                                       F.max(_null_first_key(group)).getField("value").alias("_last_g"))
    # Rows of each partition's last group: how many, and the last one's carried values.
    tail_rows = local.join(F.broadcast(bounds), "_pid").where(F.col(group).eqNullSafe(F.col("_last_g")))
    tails = tail_rows.groupBy("_pid").agg(
        F.first("_first_g").alias("_first_g"), F.first("_last_g").alias("_last_g"),
        F.count(F.lit(1)).alias("_tail_n"),
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.col("_n")).alias("_tail_last"))
    # For each partition, the earlier partitions whose last group is its first group.
    p = tails.select("_pid", "_first_g")
    q = tails.select(F.col("_pid").alias("_qpid"), F.col("_last_g").alias("_q_last_g"), "_tail_n", "_tail_last")
    carried = (p.join(q, p["_first_g"].eqNullSafe(q["_q_last_g"]) & (q["_qpid"] < p["_pid"]), "inner")
               .groupBy("_pid").agg(F.sum("_tail_n").alias("_offset"),
                                    F.max_by("_tail_last", "_qpid").alias("_carried")))
    edges = tails.select("_pid", "_first_g").join(carried, "_pid", "left")
    out = local.join(F.broadcast(edges), "_pid", "left")
    continues = F.col(group).eqNullSafe(F.col("_first_g")) & F.col("_offset").isNotNull()
    out = out.withColumn("position", (F.col("_n") + F.when(continues, F.col("_offset")).otherwise(0)).cast("int"))
    for c in carry:
        from_edge = F.when(continues & (F.col("_n") == 1), F.col("_carried").getField(c))
        out = out.withColumn(f"previous_{c}", F.coalesce(from_edge, F.col(f"_prev_{c}")))
    return out.drop("_pid", "_n", "_first_g", "_offset", "_carried", *[f"_prev_{c}" for c in carry])
