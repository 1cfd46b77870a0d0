"""Best inner products against comparing everything."""

import numpy as np
import pytest

from emporium.llm.cover_tree import top_inner_products


@pytest.mark.parametrize("block", [4096, 37])
def test_best_rows_match_brute_force(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (6, 8))
    points = centres[rng.integers(0, 6, 400)] + rng.integers(-30, 30, (400, 8))
    points[50:150] = points[50]
    rows = [(int(k), [int(x) for x in p], k % 20 == 0) for k, p in enumerate(points)]
    odd = [(None, [1] * 8, True), (900, None, True), (901, [5], True), (902, [7], False)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, asked boolean")
    found = {}
    for r in top_inner_products(vectors, "asked", 10, block).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == {*range(0, 400, 20), 901}
    assert found.pop(901) == {1: (902, 35)}
    for query, best in found.items():
        scores = points @ points[query]
        want = sorted((-int(s), k) for k, s in enumerate(scores) if k != query)[:10]
        assert [best[r] for r in range(1, 11)] == [(k, -s) for s, k in want]


def test_few_rows_and_empty_table(spark):
    kind = "vec_id long, vector array<long>, asked boolean"
    assert top_inner_products(spark.createDataFrame([], kind), "asked").count() == 0
    twice = spark.createDataFrame([(0, [1, 2], True)] * 2, kind)
    assert [tuple(r) for r in top_inner_products(twice, "asked").collect()] == [(0, 1, 0, 5)] * 2
