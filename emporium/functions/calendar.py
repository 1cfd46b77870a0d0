"""Calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.columns import ColumnLike, col

NAME_WIDTH = 9  # month and day names are blank-padded to the longest English name


def day_of_week(d: ColumnLike) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def month_name(d: ColumnLike) -> Column:
    return F.rpad(F.date_format(col(d), "MMMM"), NAME_WIDTH, " ")


def day_name(d: ColumnLike) -> Column:
    return F.rpad(F.date_format(col(d), "EEEE"), NAME_WIDTH, " ")


def year_month(d: ColumnLike) -> Column:
    """Month label such as '2017-01'."""
    return F.date_format(col(d), "yyyy-MM")


def month_index(d: ColumnLike) -> Column:
    """Months since year 0; the difference of two indexes counts calendar months."""
    c = col(d)
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")
