"""Operators on small inputs that the tests build, checked against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.functions.geo import COUNTRY_BOX
from emporium.functions.numeric import safe_ratio
from emporium.functions.timestamps import elapsed_days, elapsed_days_floor, parse_lenient, parse_strict
from emporium.operators.counting import first_and_last, orphan_keys, value_counts
from emporium.operators.dedup import keep_first, surplus_rows, surplus_rows_table
from emporium.operators.histogram import equal_width_histogram
from emporium.operators.quantiles import FINE_BUCKETS_PER_OCTAVE, exact_quantile_of_columns, exact_quantiles, order_bucket
from emporium.operators.ranking import rank_descending
from emporium.operators.sequencing import sequence_in_groups


def test_quantiles_interpolate_like_numpy(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    row = exact_quantiles(df, [], "v", {"m": 0.5, "p95": 0.95}).collect()[0]
    assert row.m == 2.5 and row.p95 == pytest.approx(np.quantile([1, 2, 3, 10], 0.95))


def test_quantiles_of_empty_input_are_null(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, [], "v", {"m": 0.5}).collect()[0].m is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.integers(-1000, 1000).map(float), st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=60),
       st.sampled_from([0.0, 0.2, 0.5, 0.95, 1.0]))
def test_grouped_quantiles_match_numpy(spark, rows, p):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.q for r in exact_quantiles(df, ["k"], "v", {"q": p}).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k] == pytest.approx(float(np.quantile(values, p)), rel=1e-9, abs=1e-9)


def test_stacked_medians_match_single_column(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 3), rng.uniform(-30, 5), rng.uniform(-70, -35)) for _ in range(300)]
    df = spark.createDataFrame(rows, "z int, lat double, lng double")
    both = {r.z: (r.lat, r.lng) for r in exact_quantile_of_columns(df, ["z"], {"lat": "lat", "lng": "lng"}, 0.5).collect()}
    for z in range(4):
        lats = [r[1] for r in rows if r[0] == z]
        lngs = [r[2] for r in rows if r[0] == z]
        assert both[z] == (pytest.approx(np.median(lats)), pytest.approx(np.median(lngs)))


def test_order_bucket_never_decreases(spark):
    values = sorted({0.0, 1e-300, -1e-300, 1.0, 2.0, 2.0000000001, 1.9999999999, -2.0, -1.5, 3.3, 1e300, -1e300,
                     7.999999999999999, 8.0, 0.1, 0.30000000000000004})
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r.b for r in df.select("v", order_bucket(F.col("v")).alias("b")).orderBy("v").collect()]
    assert buckets == sorted(buckets)


def test_rank_and_running_total_match_sorting(spark):
    rng = random.Random(5)
    rows = [(f"s{i:03d}", float(rng.choice([0, 5, 10, 10, 25.5, rng.randint(1, 900)]))) for i in range(200)]
    df = spark.createDataFrame(rows, "seller_id string, gmv double")
    got = {r.seller_id: (r.rank, r.running_value) for r in rank_descending(df, [], "gmv", "seller_id", True).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running = 0.0
    for i, (sid, g) in enumerate(ordered, start=1):
        running += g
        assert got[sid][0] == i and got[sid][1] == pytest.approx(running)


def test_keep_first_prefers_null_answer(spark):
    df = spark.createDataFrame([("r1", 1, 2), ("r1", 2, None), ("r1", 3, 5), (None, 4, 1), (None, 5, 1)],
                               "id string, n int, t int")
    kept = {r.id: r.n for r in keep_first(df, ["id"], [F.col("t").desc_nulls_first(), F.col("n")]).collect()}
    assert kept == {"r1": 2, None: 4}


def test_surplus_rows_count_nulls_as_one_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    assert df.agg(surplus_rows(df, ["k"])).collect()[0][0] == 3


def test_value_counts_keep_nulls_in_denominator(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = {r.k: r.pct for r in value_counts(df, "k", "n").collect()}
    assert got == {"a": 50.0, "b": 25.0}


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    orphans = orphan_keys(child, "k", parent, "k")
    assert orphans.count() == 2 and orphans.distinct().count() == 1


def test_surplus_rows_compare_nulls_and_zeros(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), (None, None, None), (None, None, None), ("", "a", float("nan")), ("", "a", float("nan"))]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert df.agg(surplus_rows(df, df.columns)).first()[0] == 3 == surplus_rows_table(df, df.columns).first()[0]
    assert df.agg(surplus_rows(df, ["x"])).first()[0] == 4
    assert df.limit(0).agg(surplus_rows(df, df.columns)).first()[0] == 0


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (10.0,)], "v double")
    assert [r["count"] for r in equal_width_histogram(spark, df, "v", 5).orderBy("bin").collect()] == [1, 0, 0, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = equal_width_histogram(spark, const, "v", 4).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r["count"] for r in rows) == 2


def test_first_and_last_repeat_rows_when_short(spark):
    df = spark.createDataFrame([(f"2017-{m:02d}",) for m in range(8, 0, -1)], "m string")
    found = sorted(tuple(r) for r in first_and_last(df, "m", 6).collect())
    assert found == [(part, k, f"2017-{k + shift:02d}") for part, shift in (("first", 0), ("last", 2)) for k in range(1, 7)]


def test_close_values_fall_into_many_fine_buckets(spark):
    """Latitudes of one made-up town: no bucket that is sorted holds more than 1% of them."""
    points = spark.range(50_000).select((-23.6 + F.rand(4) / 5).alias("lat"))
    sizes = points.groupBy(order_bucket(F.col("lat"), FINE_BUCKETS_PER_OCTAVE)).count()
    assert sizes.agg(F.max("count")).first()[0] <= 500
    values = sorted(r.lat for r in points.collect())
    assert exact_quantiles(points, [], "lat", {"m": 0.5}).first().m == pytest.approx((values[24_999] + values[25_000]) / 2, abs=1e-12)


def test_value_counts_give_the_quantiles_of_their_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 9.0, 1), (None, 5.0, 2), ("b", None, 4)], "k string, v double, n long")
    rows = df.select("k", "v", F.explode(F.sequence(F.lit(1), F.col("n"))))
    want = {r.k: r.q for r in exact_quantiles(rows, ["k"], "v", {"q": 0.9}).collect()}
    assert {r.k: r.q for r in exact_quantiles(df, ["k"], "v", {"q": 0.9}, weight="n").collect()} == want
    assert want == pytest.approx({"a": 6.6, None: 5.0})


def test_day_counts_truncate_and_floor(spark):
    df = spark.createDataFrame([("2017-01-03 00:00:00", "2017-01-01 12:00:00"), ("2017-01-01 00:00:00", "2017-01-02 12:00:00"),
                                ("2017-01-02 01:00:00", "2017-01-01 23:00:00")], "e string, s string")
    rows = df.select(elapsed_days(parse_strict("e"), parse_strict("s")).alias("t"),
                     elapsed_days_floor(parse_strict("e"), parse_strict("s")).alias("f")).collect()
    assert [(r.t, r.f) for r in rows] == [(1, 1), (-1, -2), (0, 0)]


def test_timestamp_parsing_strict_and_lenient(spark):
    df = spark.createDataFrame([("junk",)], "s string")
    assert df.select(parse_lenient("s")).collect()[0][0] is None
    with pytest.raises(Exception):
        df.select(parse_strict("s")).collect()


def test_ratio_rounds_exact_decimals_half_up(spark):
    df = spark.createDataFrame([(7.77, 40.0), (1.0, 32.0), (5.0, 0.0), (5.0, -1.0)], "f double, p double")
    got = [r[0] for r in df.select(safe_ratio("f", "p")).collect()]
    assert [None if g is None else float(g) for g in got] == [0.1943, 0.0313, None, None]


def test_box_edges(spark):
    df = spark.createDataFrame([(-34.0, -74.0), (6.0, -34.0), (40.0, -50.0), (None, -50.0), (None, -80.0)], "lat double, lng double")
    rows = df.select(COUNTRY_BOX.contains("lat", "lng").alias("i"), COUNTRY_BOX.outside("lat", "lng").alias("o")).collect()
    assert [(bool(r.i), r.o) for r in rows] == [(True, False), (True, False), (False, True), (False, False), (False, True)]


def test_sequence_splits_hot_group_exactly(spark):
    rng = random.Random(9)
    rows = [("hot", f"o{i:05d}", rng.randint(0, 50)) for i in range(900)]
    rows += [(f"p{rng.randint(0, 40)}", f"o{i:05d}", rng.choice([None, rng.randint(0, 50)])) for i in range(900, 1300)]
    rows += [(None, f"o{i:05d}", rng.randint(0, 50)) for i in range(1300, 1330)]
    df = spark.createDataFrame(rows, "g string, oid string, t int")
    order = [F.col("t").asc_nulls_last(), F.col("oid").asc()]
    got = {r.oid: (r.position, r.previous_oid) for r in sequence_in_groups(df, "g", order, ["oid"], partitions=7).collect()}
    expected = {}
    groups = {}
    for g, oid, t in rows:
        groups.setdefault(g, []).append((t is None, t if t is not None else 0, oid))
    for g, members in groups.items():
        previous = None
        for i, (_, _, oid) in enumerate(sorted(members), start=1):
            expected[oid] = (i, previous)
            previous = oid
    assert got == expected


def test_quantile_between_equal_values_is_that_value(spark):
    df = spark.createDataFrame([("a", 10.9)] * 20, "g string, v double")
    row = exact_quantiles(df, ["g"], "v", {"low": 0.2, "high": 0.99}).first()
    assert row.low == row.high == 10.9


def test_values_on_inner_edges_go_to_the_upper_bin(spark):
    df = spark.createDataFrame([(float(d),) for d in (0, 26, 52, 90)], "v double")
    for bins, width in ((45, 2.0), (90, 1.0)):
        rows = equal_width_histogram(spark, df, "v", bins).where("count > 0").collect()
        assert [r["bin"] for r in rows] == [1, int(26 / width) + 1, int(52 / width) + 1, bins]


def test_timestamp_with_trailing_newline_is_malformed(spark):
    df = spark.createDataFrame([("2018-01-02 03:04:05",), ("2018-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_lenient("t")).collect()] == [False, True]
