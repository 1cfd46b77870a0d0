"""Language predictions and quality verdicts on held-out rows, and exact text counts."""

import random
import re

import pytest

from emporium.llm.language_id import identify_languages, learn_languages
from emporium.llm.quality import judge_quality, learn_quality


def documents(spark, data_dir, name="documents"):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_held_out_languages(spark, sf_medium):
    docs = documents(spark, sf_medium)
    found = identify_languages(docs.where("doc_id % 4 = 0"), learn_languages(docs.where("doc_id % 4 != 0")))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0.5 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(1, "aa", "la la lo la li " * 9), (2, "bb", "xu xo xi xux " * 9), (3, None, "x"), (4, "cc", None)],
        "doc_id long, lang string, text string",
    )
    odd = [None, "", "12 -- ?!", "LA lo\nli", "xux\x00xo", "жук"]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(odd)], "doc_id long, text string, score int")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, learn_languages(labelled)).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "aa", 4: "bb", 5: found[5]}
    nothing = identify_languages(docs, learn_languages(labelled.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


def test_counts_match_plain_counting(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n", "a\na\na \n a\n", "x y z x y z", "é|😀 \x0b#\x85b c\n" * 3, "a b c d " * 30]
    texts += ["".join(rng.choice("ab é\n\t#😀 ") for _ in range(rng.randrange(400))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, True) for k, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for row in judge_quality(docs, None).collect():
        want = plain_counts(texts[row["doc_id"]])
        assert {name: row[name] for name in want} == want, texts[row["doc_id"]]
        assert row["kept"] is not want["base_failed"] and row["quality"] is None


def test_held_out_quality(spark, sf_medium):
    docs, labels = documents(spark, sf_medium), documents(spark, sf_medium, "labels")
    model = learn_quality(docs, labels.where("doc_id % 4 != 0"))
    held = labels.where("doc_id % 4 = 0").select("doc_id", "quality")
    judged = judge_quality(docs, model).withColumnRenamed("quality", "p").join(held, "doc_id").where("NOT base_failed")
    rows = judged.collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("rows", [[], [(0, 1), (1, 1)], [(None, 0), (0, None)]])
def test_no_model_without_both_labels(spark, rows):
    docs = spark.createDataFrame([(0, "a b"), (1, None)], "doc_id long, text string")
    assert learn_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int")) is None


def test_labels_without_a_text_do_not_crowd_out_the_others(spark, sf_medium):
    labels = documents(spark, sf_medium, "labels")
    some = documents(spark, sf_medium).join(labels.select("doc_id"), "doc_id", "left_semi").where("doc_id % 10 = 0")
    others = spark.range(10**6, 2 * 10**6).selectExpr("id AS doc_id", "1 AS quality")
    assert learn_quality(some, labels.select("doc_id", "quality").unionByName(others), rows=200) is not None


def test_near_copies_do_not_fill_the_training_text(spark):
    copies = [(k, "aa", "aaa copied text " * 60 + str(k)) for k in range(40)]
    others = [(100 + k, "aa", f"z{k} other words " * 60) for k in range(40)]
    labelled = spark.createDataFrame(copies + others, "doc_id long, lang string, text string")
    (_, text), = learn_languages(labelled).texts
    assert text.count("other") > 5 * text.count("copied")
