"""Toxicity scores on held-out rows and odd input."""

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm.toxicity import _Network, _word_codes, learn_toxicity, score_toxicity


def table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_made_up_insults_are_found_in_other_texts(spark):
    """The words and labels are made up: a text is toxic if one of two abusive stems occurs in it."""
    rng = np.random.default_rng(3)
    texts = []
    for k in range(1200):
        lang = k % 2
        words = [f"{'ab'[lang]}{w}" for w in rng.integers(0, 300, rng.integers(3, 60))]
        if k % 5 < 2:
            words.insert(rng.integers(0, len(words)), ("grolnik", "vertrapf")[lang] + str(rng.integers(0, 50)))
        texts.append((k, " ".join(words), "ab"[lang], int(k % 5 < 2)))
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    model = learn_toxicity(rows.where("doc_id < 900").drop("toxic"), rows.select("doc_id", "toxic"))
    odd = [(2000, None, "a", 0), (2001, "", None, 0), (2002, "?! ,", "b", 0), (2003, "GROLNIK7! " + "a1 " * 50_000, "b", 1)]
    docs = rows.where("doc_id >= 900").union(spark.createDataFrame(odd, rows.schema)).withColumnRenamed("toxic", "score")
    found = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert len(found) == 304 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    right = sum(found[k]["predicted"] == toxic for k, *_, toxic in texts[900:] + odd)
    assert right >= 0.97 * 304
    assert [found[k]["predicted"] for k in (2000, 2001, 2002, 2003)] == [0, 0, 0, 1]


def test_held_out_documents(spark, sf_medium):
    docs, labels = table(spark, sf_medium, "documents"), table(spark, sf_medium, "labels")
    model = learn_toxicity(docs, labels.where("doc_id % 4 != 0"))
    rows = score_toxicity(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    toxic, clean = ([r["predicted"] for r in rows if r["toxic"] == label] for label in (1, 0))
    assert np.mean(toxic) >= 0.6 and np.mean(clean) <= 0.1


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(None, 0), (0, None)]])
def test_no_model_without_both_labels(spark, labels):
    docs = spark.createDataFrame([(0, "a b", None), (1, None, "x")], "doc_id long, text string, lang string")
    assert learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")) is None
    assert [tuple(r) for r in score_toxicity(docs, None).collect()] == [(0, 0.0, 0), (1, 0.0, 0)]
    assert score_toxicity(docs.limit(0), None).collect() == []


def test_a_text_scores_the_same_beside_others():
    network = _Network.fresh()
    texts = ["one two three", "", "x", "five, six! seven", None, "a b"]
    together = network.scores(*_word_codes(pa.array(texts)))
    alone = [network.scores(*_word_codes(pa.array([text], pa.string())))[0] for text in texts]
    assert np.allclose(together, alone, atol=1e-6)


def test_texts_beyond_the_first_rows_train_too(spark):
    """The words, labels and 60 languages are made up; the first rows can't have texts of all languages."""
    texts = [(k, f"w{k % 60} a b" + " grolnik" * (k % 7 < 3), f"l{k % 60}", int(k % 7 < 3)) for k in range(900)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    model = learn_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"), rows=60)
    assert model.words.shape[1] == len(model.by_language) == 60
    found = score_toxicity(rows, model).join(rows.select("doc_id", "toxic"), "doc_id")
    assert found.where("predicted = toxic").count() >= 0.97 * 900
