"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return the columns
of `documents`. Results between stages are written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.jaccard_join import similar_groups
from emporium.llm.jobs import read_table, tokenizer_file
from emporium.llm.language_id import UNKNOWN, identify_languages, learn_languages
from emporium.llm.packing import pack_documents
from emporium.llm.quality import judge_quality, learn_quality
from emporium.llm.secrets import find_secrets, redact
from emporium.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return judge_quality(rows, model, carried="row").where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language that can be told, and set `lang` to the one found.

    Languages are learned from all labelled rows of the table `documents`. If it has none, no
    language can be told: documents with a letter stay as they are.
    """
    samples = learn_languages(read_table(spark, sf_dir, "documents"))
    if not samples.texts:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    found = identify_languages(rows, samples, carried="row").where(F.col("lang_pred") != UNKNOWN)
    return found.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    # The hash tells rows apart that share an id; only rows that repeat as a whole share both.
    rows = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    groups = similar_groups(rows.select(F.col("_key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("_rows"))
    chosen = rows.join(first, "_key")
    repeated = chosen.where("_rows > 1").dropDuplicates(["_key"])
    return chosen.where("_rows = 1").unionByName(repeated).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts, but for examples that many sources share."""
    found = find_secrets(docs, owner="source", repository="doc_id")
    text = redact(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into full training sequences: one row per piece, with its token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_quality),
    ("language id", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table `documents` through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
