"""Entry functions of the training-data operators: each takes a session and the folder of tables.

They apply an operator to a whole table and reduce its results to counts, positions and checksums
that are small enough to keep and compare for every row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.cover_tree import top_inner_products
from emporium.llm.infilling import fill_in_middle, original_text
from emporium.llm.jaccard_join import similar_groups
from emporium.llm.language_id import identify_languages, learn_languages
from emporium.llm.language_model import score_texts
from emporium.llm.packing import pack_documents
from emporium.llm.quality import judge_quality, learn_quality
from emporium.llm.secrets import BARE, find_secrets
from emporium.llm.sharding import balanced_shards
from emporium.llm.storage import stored
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.token_ids import encode_documents
from emporium.llm.toxicity import learn_toxicity, score_toxicity
from emporium.llm.vector_codes import compress_vectors
from emporium.operators.joins import join_null_safe
from emporium.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-pair ids and decode them: counts and SHA-256 digests."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into full sequences of at most 4096 tokens: one row per piece."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_group",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report every document as read back from them."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts, a digest of the keyword and key patterns' spans, and
    all spans. A document's source owns it, and the document itself stands for a repository."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs, owner="source", repository="doc_id", keep=["doc_id"])

    def label(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != BARE.name)
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, label), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", label), ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["copied"])).cast("long").alias("n_copied"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Put all documents into shards of even row counts, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.concat_ws(":", F.xxhash64("text"), F.crc32(text.cast("binary")))).alias("link"),
    )
    return balanced_shards(docs, "link", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from the labelled ones outside a held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    samples = learn_languages(docs.where(~held_out))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed rules and the verdict learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of 3-word shingles are at least 90 percent alike."""
    return similar_groups(read_table(spark, data_dir, "documents"), words_each=3, least=0.9)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model learned from all but a held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in whole numbers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"),
        (F.col("vec_id") % 100 == 0).alias("asked"),
    )
    return top_inner_products(vectors, "asked")


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all documents for fill-in-the-middle training: cuts, and digests of the new text and of
    the text rebuilt from it."""
    rewritten = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rewritten.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to eight bytes each: codes, errors and a digest of the codebooks."""
    found, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    found = stored(found, "vector-codes")
    # The sums are read back from files, whose size tells Spark whether it can broadcast them.
    by_label = stored(found.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    hex_code = F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "")
    return join_null_safe(found, by_label, ["label"]).select(
        "vec_id", hex_code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels outside a held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
