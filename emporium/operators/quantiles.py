"""Exact interpolated quantiles that hold no group in memory.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, so one
hot group (a ZIP prefix with a tenth of all points, a state with a third of all orders) lands in
the memory of one task. This operator selects the order statistics instead, by narrowing the range
of values around each of them:

1. count each distinct value per group (map-side combined);
2. put values into order-preserving buckets (256 per power of two) and count rows per bucket;
   running bucket counts give each bucket's rank range, and only buckets holding a target rank stay;
3. split what is in them again, 4096 times finer. A ZIP prefix whose coordinates all begin with the
   same three digits fills one of the first buckets, but thousands of the second ones;
4. ranks inside the kept buckets come from a sorted window over their distinct values, which
   Spark spills to disk if it must.

The result is the linear interpolation between order statistics that ``percentile`` and numpy's
default use: position (n - 1) * p, the median of 1, 2, 3, 10 is 2.5.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.joins import join_null_safe

BUCKETS_PER_OCTAVE = 256
FINE_BUCKETS_PER_OCTAVE = 2**20
_OCTAVE_OFFSET = 1100  # above the binary exponent range of doubles, so magnitudes stay positive


def order_bucket(c: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A long that never decreases as the double ``c`` increases; 0 for zero.

    The bucket is the binary exponent and the leading fraction bits of the magnitude, signed.
    Scaling by powers of two is exact, so an exponent that is off by one near a power of two
    still yields the neighbouring bucket and the order holds.
    """
    a = F.abs(c)
    e = F.floor(F.log2(a))
    magnitude = F.floor(a * per_octave / F.pow(F.lit(2.0), e)) + (e - 1 + _OCTAVE_OFFSET) * per_octave + 1
    return F.when(c == 0, F.lit(0).cast("long")).when(c > 0, magnitude.cast("long")).otherwise(-magnitude.cast("long"))


def _holding(buckets: DataFrame, group: Sequence[str], bucket: str, probs: Mapping[str, float]) -> DataFrame:
    """Of buckets with their row counts (``_bn``), group sizes (``_n``) and the rank where their group
    begins (``_first``), those that hold a target rank, with the rank where they begin (``_start``)."""
    running = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    ranged = (buckets.withColumn("_end", F.col("_first") + F.sum("_bn").over(running))
              .withColumn("_start", F.col("_end") - F.col("_bn")))
    targets = [end(_position(p)) for p in probs.values() for end in (F.floor, F.ceil)]
    hits = F.exists(F.array(*targets), lambda r: (r >= F.col("_start")) & (r < F.col("_end")))
    return ranged.where(hits).select(*group, bucket, "_start", "_n")


def _position(p: float) -> Column:
    return (F.col("_n") - 1).cast("double") * F.lit(float(p))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                    weight: str | None = None) -> DataFrame:
    """Per group of ``keys`` (null keys form one group; no keys: one global row), one column per
    entry of ``probs`` holding the exact interpolated quantile of the non-null, non-NaN values of
    ``value``. Groups without values are absent; the global row is null when there are none.

    If ``df`` is itself a table of value counts, ``weight`` names the column with the counts.
    """
    keys = list(keys)
    names = list(probs)
    v = F.col(value).cast("double")
    rows = F.count(F.lit(1)) if weight is None else F.sum("_w")
    vals = df.select(*keys, v.alias("_v"), *([F.col(weight).alias("_w")] if weight else []))
    counted = (vals.where(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*keys, "_v").agg(rows.alias("_c"))
               .withColumn("_b", order_bucket(F.col("_v"))).withColumn("_f", order_bucket(F.col("_v"), FINE_BUCKETS_PER_OCTAVE)))

    coarse = (counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bn"))
              .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*keys))).withColumn("_first", F.lit(0)))
    near = join_null_safe(counted, _holding(coarse, keys, "_b", probs), keys + ["_b"])
    fine = near.groupBy(*keys, "_b", "_f").agg(F.sum("_c").alias("_bn"), F.min("_n").alias("_n"), F.min("_start").alias("_first"))
    inside = join_null_safe(counted, _holding(fine, keys + ["_b"], "_f", probs), keys + ["_b", "_f"])

    # Rank range of each distinct value inside the wanted buckets.
    run = Window.partitionBy(*keys, "_b", "_f").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.withColumn("_vend", F.col("_start") + F.sum("_c").over(run))
              .withColumn("_vstart", F.col("_vend") - F.col("_c")))
    for name, p in probs.items():
        pos = _position(p)
        ranked = (ranked.withColumn(f"_pos_{name}", pos)
                  .withColumn(f"_lo_{name}", F.when((F.floor(pos) >= F.col("_vstart")) & (F.floor(pos) < F.col("_vend")), F.col("_v")))
                  .withColumn(f"_hi_{name}", F.when((F.ceil(pos) >= F.col("_vstart")) & (F.ceil(pos) < F.col("_vend")), F.col("_v"))))
    aggs = []
    for name in names:
        aggs += [F.max(f"_pos_{name}").alias(f"_pos_{name}"), F.max(f"_lo_{name}").alias(f"_lo_{name}"),
                 F.max(f"_hi_{name}").alias(f"_hi_{name}")]
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for name in names:
        pos, lo, hi = F.col(f"_pos_{name}"), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        low, high = F.floor(pos), F.ceil(pos)
        # In this form equal neighbours give exactly their value.
        interpolated = lo + (hi - lo) * (pos - low)
        out.append(F.when(low == high, lo).otherwise(interpolated).alias(name))
    return picked.select(*keys, *out)


def exact_quantile_of_columns(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str], prob: float) -> DataFrame:
    """Per group of ``keys``, the exact interpolated ``prob`` quantile of several columns at
    once: ``columns`` maps each output name to its input column. The columns are stacked into
    one long table, so a single selection serves all of them."""
    keys = list(keys)
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_which"), F.col(c).cast("double").alias("_v")) for name, c in columns.items()
    ])).alias("_s")).select(*keys, "_s._which", "_s._v")
    q = exact_quantiles(stacked, keys + ["_which"], "_v", {"_q": prob})
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("_which") == name, F.col("_q"))).alias(name) for name in columns])
