"""Word-pair scores against plain counting."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from emporium.llm.language_model import _BUCKETS, RANGE_CHUNKS, hash_ranges, learn_weights, score_texts


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", low) + ["\n"]


def test_base_scores_match_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "É a A", "a\x0bb"] + [
        " ".join(f"w{int(rng.paretovariate(1))}" for _ in range(rng.randrange(80))) for _ in range(80)
    ]
    rows = [(k, text, k % 7 == 2, "clash") for k, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, chunk string")
    found = score_texts(docs).collect()
    counts = Counter(t for _, text, held, _ in rows if not held for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for row in found:
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in own)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(7)
    follows = {w: rng.sample(range(40), 2) for w in range(40)}
    texts = []
    for _ in range(200):
        word, text = rng.randrange(40), []
        for _ in range(40):
            text.append(f"w{word}")
            word = rng.choice(follows[word])
        texts.append(" ".join(text))
    docs = spark.createDataFrame([(k, t, k % 5 == 0) for k, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    held = score_texts(docs).where("held_out").collect()
    assert sum(r["score"] for r in held) > 0.5 * sum(r["base_score"] for r in held)


def test_weights_follow_the_better_estimate():
    weights = learn_weights(np.array([[5, 2, 30], [9, 0, 4]]), np.array([1000, 1000]), known=100)
    assert weights.shape == (_BUCKETS, 3) and np.allclose(weights.sum(axis=1), 1)
    assert weights[5, 0] > 0.9 and weights[9, 1] > 0.9


def test_empty_table_and_no_training_rows(spark):
    kind = "doc_id long, text string, held_out boolean"
    assert score_texts(spark.createDataFrame([], kind)).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", True)], kind)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)


def test_weights_come_from_every_training_document(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(1))}" for _ in range(60)) for _ in range(60)]
    totals = []
    for first in (0, 1000):
        rows = [(first + k, text, False) for k, text in enumerate(texts)]
        found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
        totals.append([r["score"] for r in sorted(found, key=lambda r: r["doc_id"])])
    assert totals[0] == pytest.approx(totals[1])


def test_a_hash_range_keeps_its_size_as_texts_grow():
    assert [hash_ranges(chunks, cores=6) for chunks in (0, 1, 40)] == [12, 12, 12]
    assert all(chunks / hash_ranges(chunks, cores) <= RANGE_CHUNKS for chunks in (200, 1_999, 10_000) for cores in (1, 6))
