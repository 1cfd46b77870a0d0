"""Money, ratios and shares.

Money arrives as doubles holding whole cents. Sums go through ``decimal(18,2)`` so that they are
exact and independent of partitioning; floating sums change with the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.columns import ColumnLike, col

MONEY = "decimal(18,2)"


def money(c: ColumnLike) -> Column:
    """A money value as an exact decimal of cents."""
    return col(c).cast(MONEY)


def money_sum(c: ColumnLike) -> Column:
    """Exact sum of a money column, as a decimal; null when there are no values."""
    return F.sum(money(c))


def money_sum_or_zero(c: ColumnLike) -> Column:
    """Exact sum of a money column as a double, 0 when there are no values."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY)).cast("double")


def safe_ratio(num: ColumnLike, den: ColumnLike, places: int = 4) -> Column:
    """num / den on the exact decimal values, rounded half away from zero to ``places``.

    Null unless the denominator is above 0 and the numerator is present.
    """
    n, d = money(num), money(den)
    # decimal(18,2) over decimal(18,2) keeps 20 places, so rounding to ``places`` rounds once.
    quotient = F.round(n / d, places)
    return F.when((d > 0) & n.isNotNull(), quotient).cast(f"decimal(18,{places})")


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """part over total times 100, unrounded; null when total is 0 or null."""
    return F.try_divide(col(part).cast("double") * 100.0, col(total).cast("double"))


def percent_even(part: ColumnLike, total: ColumnLike, places: int) -> Column:
    """part over total times 100, rounded half to even to ``places``."""
    return F.bround(percent(part, total), places)


def ratio(part: ColumnLike, total: ColumnLike) -> Column:
    """part over total as a double; null when total is 0 or null."""
    return F.try_divide(col(part).cast("double"), col(total).cast("double"))
