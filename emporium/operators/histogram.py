"""Equal-width histograms and dense grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def equal_width_histogram(spark: SparkSession, values: DataFrame, value: str, bins: int,
                          count_name: str = "count", weight: str | None = None) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over its observed range.

    The range is the minimum to the maximum of the values (widened by 0.5 each way when they are
    all equal); a value on an inner edge goes to the upper bin and the maximum to the last bin.
    One row per bin 1..bins, empty bins with 0: ``bin, lower, upper, <count_name>``. No rows when
    there are no values. The range is a one-row scalar subquery, so no join is needed to apply it.
    If ``values`` is a table of value counts, ``weight`` names the column with the counts.
    """
    v = F.col(value).cast("double")
    rows = F.lit(1) if weight is None else F.col(weight)
    present = values.select(v.alias("_v"), rows.alias("_w")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Both ends in one scalar subquery, evaluated once.
    ends = present.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
    lo_raw, hi_raw = ends.getField("lo"), ends.getField("hi")
    constant = lo_raw == hi_raw
    lo = F.when(constant, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(constant, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))
    # The quotient may round to the wrong side of an edge, so the value is held against the edges.
    near = F.floor((F.col("_v") - lo) / width).cast("int")
    above, below = F.col("_v") >= lo + (near + 1) * width, F.col("_v") < lo + near * width
    bin_of = F.least(near + F.when(above, 2).when(below, 0).otherwise(1), F.lit(bins))
    counts = present.groupBy(bin_of.alias("bin")).agg(F.sum("_w").alias(count_name))
    # The spine has exactly ``bins`` rows: a parameter, not a function of the data.
    spine = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .where(lo_raw.isNotNull())
             .withColumn("lower", lo + (F.col("bin") - 1) * width)
             .withColumn("upper", lo + F.col("bin") * width))
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))
