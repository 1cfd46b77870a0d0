"""Vector codes against the same steps in plain Python integers."""

import math
import random

import numpy as np
import pytest

from emporium.llm.vector_codes import compress_vectors, exact_product


def plainly(vectors, parts, entries, rounds, scale=4096):
    """Codes and errors of {id: vector}, and the codebooks."""
    whole = {k: [math.floor(scale * x) for x in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        used = [{} for _ in books]
        for v in cut.values():
            for p, part in enumerate(v):
                used[p].setdefault(nearest(p, part)[1], []).append(part)
        for p, found in enumerate(used):
            for k, near in found.items():
                books[p][k] = [sum(xs) // len(xs) for xs in zip(*near)]
    best = {k: [nearest(p, part) for p, part in enumerate(v)] for k, v in cut.items()}
    return {k: ([c for _, c in v], sum(d for d, _ in v)) for k, v in best.items()}, books


@pytest.mark.parametrize("size", [0.3, 20000.0])
def test_codes_match_plain_integers(spark, size):
    rng = random.Random(5)
    vectors = {k: [rng.uniform(-size, size) for _ in range(8)] for k in range(0, 300, 3)}
    vectors |= {k: vectors[k - 1] for k in range(1, 200, 3)}
    odd = {900: None, 901: [None] * 8, 902: [math.nan] * 8, 903: [math.inf] + [0.0] * 7, 904: [1.0], 905: []}
    rows = [(k, v, k % 3, "more") for k, v in (vectors | odd).items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    found, books = compress_vectors(table.repartition(5), parts=4, entries=16, rounds=3)
    want, want_books = plainly(vectors, 4, 16, 3)
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in found.collect()} == want
    assert books.tolist() == want_books


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    found, books = compress_vectors(spark.createDataFrame([], kind))
    assert found.collect() == [] and books.size == 0
    twice = spark.createDataFrame([(1, [0.5] * 8, None)] * 2, kind)
    found, books = compress_vectors(twice)
    assert [(r["codes"], r["error"]) for r in found.collect()] == [([0] * 8, 0)] * 2


def test_components_beyond_exact_distances_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1e30] * 8, 0)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="must stay below"):
        compress_vectors(table)[0].collect()


def test_products_are_exact():
    rng = np.random.default_rng(2)
    left, right = rng.integers(-(2**31), 2**31, (3, 40, 6)), rng.integers(-(2**28), 2**28, (3, 6, 5))
    want = (left.astype(object) @ right.astype(object)).astype(np.int64)
    assert (exact_product(left, right) == want).all()
