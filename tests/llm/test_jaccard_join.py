"""The similarity join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from emporium.llm.jaccard_join import COUNTER_BITS, cluster_links, count_shingles, count_vector, rare_shingles, similar_groups


def plain_components(texts, size, least):
    """Components by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", low)
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets.append(runs)
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and shared >= least * len(sets[a] | sets[b]) - 1e-9:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label, [len(s) for s in sets]


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "least"), [(3, 0.9), (5, 0.8)])
def test_components_match_all_pairs(spark, size, least):
    rng = random.Random(size)
    texts = [None, "", " \n", "One two", "one TWO", "one", "a b c", "A b  c", "a b c d", "É é é", "é é é"]
    for _ in range(25):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.choice([4, 9, 12, 40, 150, 400]))]
        texts += [edited(words, rng, k) for k in (0, 0, 1, 1, 2, 3, 5)]
    passage = " ".join(f"p{k}" for k in range(60))
    texts += [passage + " " + " ".join(f"x{rng.random()}" for _ in range(n)) for n in (1, 2, 3, 4, 5, 6, 30, 60)]
    want, sizes = plain_components(texts, size, least)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r["doc_id"]: r for r in similar_groups(docs, size, least).collect()}
    assert [found[k]["n_shingles"] for k in range(len(texts))] == sizes
    assert [found[k]["component_id"] for k in range(len(texts))] == want


def test_similar_sets_always_share_a_rare_shingle():
    rng = np.random.default_rng(3)
    levels = rng.integers(0, 200, 1 << COUNTER_BITS).astype(np.uint8)
    for least in (0.8, 0.9):
        for size in [*range(1, 60), 100, 333, 2000]:
            base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            dropped = int(len(base) * (1 - least) + 1e-9)
            rarest_first = np.lexsort((base, levels[base >> np.uint64(64 - COUNTER_BITS)]))
            other = np.sort(base[rarest_first[dropped:]])
            assert set(rare_shingles(base, levels, least).tolist()) & set(rare_shingles(other, levels, least).tolist())


def test_shingles_are_counted_over_all_rows(spark):
    docs = spark.createDataFrame([("a b c d",), ("A b c",), ("x y z",), (None,)], "text string").repartition(3)
    levels = count_shingles(docs, 3)
    assert sorted(levels[levels > 0].tolist()) == [8, 8, 13]  # 1, 1 and 2 documents


def test_links_between_blocks_only_cross_sides():
    sets = [np.arange(k, k + 100, dtype=np.uint64) << np.uint64(40) for k in (0, 1, 2, 500)]
    points = np.stack([count_vector(s) for s in sets]).astype(np.int64)
    assert len(cluster_links(points, 0.9, sets)) == 2
    assert len(cluster_links(points, 0.9)) >= 2
    assert cluster_links(points[:2], 0.9, sets[:2], np.array([0, 1])) == [(0, 1)]
    assert cluster_links(points[:2], 0.9, sets[:2], np.array([1, 1])) == []


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
