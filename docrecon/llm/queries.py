"""The operators with production settings, each over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.llm import (
    bpe,
    byte_bpe,
    hard_negatives,
    language,
    licenses,
    merkle,
    mixing,
    near_duplicates,
    passages,
    quality,
    url_filter,
    vector_duplicates,
    vector_search,
)

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(key: str, folds: int) -> Column:
    """A fixed split of the documents into folds, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string")) % folds


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out third."""
    docs = table(spark, folder, "documents")
    model = quality.train_quality(docs, table(spark, folder, "labels"), fold("doc_id", 3) != 1)
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents have."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-equal vectors and component of every vector."""
    return vector_duplicates.link_vectors(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    return vector_search.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents")).select(
        "doc_id", "class_id", "kept")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = language.train_language(docs, fold("doc_id", 5) != 0)
    return (docs.select("doc_id", language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), "found.score"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    ids = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary_path())
    return bpe.decode(ids, vocabulary_path()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document on the level of bytes; digests of the ids and of the decoded text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    ids = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(ids, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest of all documents and each one's proof, tried on documents of which a seventh were tampered with."""
    changed = [F.col("n_chars") + 1 if name == "n_chars" else F.col(name) for name in merkle.FIELDS]
    tampered = F.when(fold("doc_id", 7) == 0, merkle.leaf_digest(changed)).alias("tampered")
    proofs = merkle.manifest(table(spark, folder, "documents"), keep=[tampered])
    leaf = F.coalesce("tampered", "leaf")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof_sha256"),
        merkle.fold(leaf, F.col("position"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where a seventh of the labels are moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150 % of all words takes of each document, sources weighing 3, 1, 2 in turn."""
    return mixing.plan_mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "passes", "spans")
