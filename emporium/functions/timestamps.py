"""Event-time parsing and day counts.

Source files carry zone-less 'yyyy-MM-dd HH:mm:ss' text. Models parse it strictly (a malformed
value stops the job); the profiler parses it leniently (a malformed value becomes null). Two day
counts exist: truncated toward zero, as the warehouse facts count, and rounded down, as the
profile counts. Minus 36 hours is -1 in the first and -2 in the second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.columns import ColumnLike, col

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
SECONDS_PER_DAY = 86400


def parse_lenient(c: ColumnLike) -> Column:
    """Zone-less timestamp from text; null for null or malformed text."""
    c = col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_strict(c: ColumnLike, what: str = "timestamp") -> Column:
    """Zone-less timestamp from text; null stays null and malformed text raises an error."""
    c = col(c)
    parsed = parse_lenient(c)
    failure = F.raise_error(F.concat(F.lit(f"malformed {what}: "), c)).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(parsed.isNotNull(), parsed).otherwise(failure)


def elapsed_seconds(end: ColumnLike, start: ColumnLike) -> Column:
    """Seconds from start to end as a decimal, computed on the zone-less difference."""
    gap = col(end) - col(start)
    return (
        F.extract(F.lit("DAY"), gap).cast("decimal(20,6)") * SECONDS_PER_DAY
        + F.extract(F.lit("HOUR"), gap) * 3600
        + F.extract(F.lit("MINUTE"), gap) * 60
        + F.extract(F.lit("SECOND"), gap)
    )


def elapsed_days(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero; null if either is null."""
    return F.extract(F.lit("DAY"), col(end) - col(start)).cast("int")


def elapsed_days_floor(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole 24-hour periods from start to end, rounded down; null if either is null."""
    return F.floor(elapsed_seconds(end, start) / SECONDS_PER_DAY).cast("int")
