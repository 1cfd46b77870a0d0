"""Top-1-per-group selection and surplus-row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the whole first row of each key group under ``order``; null keys form one group.

    Planned as a shuffle on the keys with a partial top-1 limit before the exchange
    (``WindowGroupLimit``), so a hot key sends at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """128 bits that tell rows apart by ``cols``, nulls comparing equal: two hashes from different starts.

    Spark's hash passes over nulls, so which columns are null is hashed too. Among a trillion different
    rows, the chance that any two share a digest is below 1 in 10**14.
    """
    # Zero and minus zero are equal, as in a grouping.
    values = [F.col(c) + F.lit(0.0) if isinstance(df.schema[c].dataType, DoubleType) else F.col(c) for c in cols]
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    return F.struct(F.xxhash64(nulls, *values), F.xxhash64(F.lit(1), nulls, *values))


def _row_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """One column's own value, or the digest of several: far less to shuffle than whole rows."""
    return F.struct(F.col(cols[0])) if len(cols) == 1 else row_digest(df, cols)


def surplus_rows(df: DataFrame, cols: Sequence[str]) -> Column:
    """Rows beyond the first among rows equal on ``cols``, nulls comparing equal.

    An aggregate column for ``df.agg``: the row count less the number of distinct keys, where a null
    key value counts as one value. 0 for an empty table.
    """
    return (F.count(F.lit(1)) - F.count_distinct(_row_key(df, cols))).cast("long")


def surplus_rows_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-row table with ``surplus_rows``: rows beyond the first per group of equal ``cols``."""
    groups = df.groupBy(_row_key(df, cols).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))
