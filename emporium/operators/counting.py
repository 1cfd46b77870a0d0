"""Value counts with shares, orphan keys, and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import percent


def value_counts(df: DataFrame, column: str, count_name: str, pct_name: str = "pct") -> DataFrame:
    """Rows per distinct non-null value and their share of all rows, times 100.

    Nulls get no row but stay in the denominator. The total is a scalar subquery.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn(pct_name, percent(F.col(count_name), total))


def add_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based position under ``order``, for small results such as top-k lists and bins."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null key equals no non-null parent key (exact comparison)."""
    c = child.where(F.col(child_col).isNotNull())
    p = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return c.join(p, c[child_col] == p["_parent_key"], "left_anti")


def first_and_last(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the smallest ``key`` as ``part`` 'first' and the n with the largest as 'last', each
    with its ``position`` from the smallest on; with fewer than 2n rows some rows are in both parts."""
    ends = [("first", df.orderBy(F.col(key).asc()).limit(n)), ("last", df.orderBy(F.col(key).desc()).limit(n))]
    first, last = (add_position(rows, [F.col(key)]).select(F.lit(part).alias("part"), "position", *df.columns) for part, rows in ends)
    return first.unionByName(last)
