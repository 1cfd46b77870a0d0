"""Small helpers shared by the column functions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnLike) -> Column:
    """Null, or NaN for a floating column: both count as absent values."""
    c = col(c)
    return c.isNull() | F.isnan(c)
