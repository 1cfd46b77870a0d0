"""Learned models, checked on held-out orders and against brute-force computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from emporium import jobs
from tests.conftest import data_root


def _auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def medium():
    return os.path.join(data_root(), "sf0.01")


def test_delivery_model_beats_training_median(spark, medium):
    scored = jobs.delivery_days_model(spark, medium).collect()
    assert scored and all(r.predicted_days >= 0 for r in scored)
    train = (jobs.fct_orders(spark, medium).where((F.col("order_date") < "2018-05-01") & F.col("days_to_deliver").isNotNull())
             .select("days_to_deliver").collect())
    median = float(np.median([r.days_to_deliver for r in train]))
    mae = np.mean([abs(r.predicted_days - r.actual_days) for r in scored])
    baseline = np.mean([abs(median - r.actual_days) for r in scored])
    assert mae <= baseline


def test_low_score_model_ranks_held_out_orders(spark, medium):
    rows = jobs.low_score_model(spark, medium).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert _auc([r.probability for r in rows], [r.label for r in rows]) >= 0.6


def test_repeat_buyer_labels_follow_definition(spark, medium):
    rows = jobs.repeat_buyer_model(spark, medium).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    sales = (jobs.fct_orders(spark, medium).where(~F.col("order_status").isin("canceled", "unavailable")
                                                  & F.col("customer_unique_id").isNotNull())
             .select("customer_unique_id", "order_id", "purchased_at", "order_date").collect())
    by_person = {}
    for r in sales:
        by_person.setdefault(r.customer_unique_id, []).append(r)
    for r in rows:
        history = sorted(by_person[r.customer_unique_id], key=lambda x: (x.purchased_at is None, x.purchased_at, x.order_id))
        assert history[0].order_id == r.order_id
        later = [h for h in history[1:] if (h.order_date - r.first_purchase_date).days <= 180]
        assert r.label == (1 if later else 0)


@pytest.mark.parametrize("model", [jobs.low_score_model, jobs.repeat_buyer_model])
def test_classifiers_score_after_an_observed_query(spark, sf_small, model):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert all(0.0 <= r.probability <= 1.0 for r in model(spark, sf_small).collect())


def test_kmeans_assigns_nearest_centre(spark, medium):
    rows = jobs.customer_segments_kmeans(spark, medium).collect()
    assert len({r.segment for r in rows}) > 1
    x = np.array([[r.recency_days, np.log1p(r.frequency), np.log1p(r.monetary)] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    seg = np.array([r.segment for r in rows])
    centres = np.array([z[seg == s].mean(axis=0) for s in sorted(set(seg))])
    within = sum(((z[seg == s] - centres[i]) ** 2).sum() for i, s in enumerate(sorted(set(seg))))
    total = ((z - z.mean(axis=0)) ** 2).sum()
    assert within < 0.5 * total


def test_forecast_matches_least_squares(spark, medium):
    got = {r.product_category_name_en: r for r in jobs.category_gmv_forecast(spark, medium).collect()}
    fo = jobs.fct_orders(spark, medium).where(~F.col("order_status").isin("canceled", "unavailable")
                                             & F.col("order_date").between("2017-01-01", "2018-08-31"))
    items = jobs.fct_order_items(spark, medium).join(fo.select("order_id", "order_date"), "order_id")
    prods = jobs.dim_products(spark, medium).select("product_id", "product_category_name_en")
    rows = items.join(prods, "product_id", "left").select("product_category_name_en", "order_date", "price").collect()
    series = {}
    for r in rows:
        m = r.order_date.year * 12 + r.order_date.month - 1
        series.setdefault(r.product_category_name_en, {}).setdefault(m, 0.0)
        series[r.product_category_name_en][m] += r.price
    last = 2018 * 12 + 7
    for cat, months in series.items():
        y = np.array([months.get(m, 0.0) for m in range(last - 5, last + 1)])
        slope, intercept = np.polyfit(np.arange(6.0), y, 1)
        assert got[cat].forecast_gmv == pytest.approx(max(0.0, intercept + slope * 6), rel=1e-6, abs=1e-6)
        assert got[cat].forecast_month == "2018-09"
