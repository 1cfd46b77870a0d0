"""Equi-joins where a null key matches a null key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key column.

    The right side's keys are renamed first, so the two sides may come from the same lineage.
    Spark plans null-safe equality as an ordinary hash or sort-merge equi-join.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    if not cond:
        raise ValueError("a join needs at least one key")
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    key_cols = [F.coalesce(left[k], renamed[f"_rk_{k}"]).alias(k) if how in ("right", "full", "outer")
                else left[k] for k in keys]
    rest = [left[c] for c in left.columns if c not in keys] + [renamed[c] for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)
