"""The corpus pipeline, stage by stage, on rows with nulls and repeated ids."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages
from emporium.llm.storage import stored


def test_stages_keep_columns_and_drop_only_what_they_reject(spark, sf_small):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder with public tokenizers")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    good = docs.where("doc_id = 1").first()
    # Made-up rows: two with null ids, a repeated one, and a secret.
    secret = "made up password=hunter2hunter2 here "
    extra = [(None, good["text"].upper(), None, None, None), (None, None, "en", "s", 0), tuple(good),
             (10**6, secret + " ".join(f"{w}{k % 7}" for k, w in enumerate(good["text"].split())), "en", "own", 5)]
    docs = stored(docs.unionByName(spark.createDataFrame(extra, docs.schema)), "test-documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_small), "test-stage")
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
        if name == "near duplicates":
            assert docs.where("doc_id = 1").count() <= 1
        if name == "secret scan":
            assert docs.where("text LIKE '%hunter2%'").count() == 0
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert docs.where("length > 0").count() > 0


def test_documents_without_labels_keep_their_place(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id < 40 AND text RLIKE '[a-z]'")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = keep_known_languages(spark, unlabelled, sf_small).select("doc_id", "lang").collect()
    assert len(found) == docs.count() and all(r["lang"] for r in found)
    odd = spark.createDataFrame([(-1, "12 -- ?!", None, "s", 8), (-2, None, None, "s", 0)], docs.schema)
    unlabelled.unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    kept = keep_known_languages(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in found)
