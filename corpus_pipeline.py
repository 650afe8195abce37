"""From raw documents to tokens: language, near-duplicates, repeated passages, mix, encoding.

Every stage is a function of (spark, docs, folder of input tables). Its result is written to
the shared folder and read again before the next stage, so a lost executor costs one stage's
work at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.llm import bpe, language, mixing, near_duplicates, passages
from docrecon.llm.queries import table, vocabulary_path
from docrecon.llm.storage import saved

LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; a missing ``lang`` is filled in.

    Texts without letters go, and so do those where no language is likelier than all others
    together. Without any labelled row there is no model, and every text with a letter stays.
    """
    model = language.train_language(docs, F.lit(True))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language.identify(F.col("text"), model).alias("found"))
    return (found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_SCORE))
            .select(*(F.coalesce("row.lang", "found.lang").alias(c) if c == "lang" else F.col("row")[c].alias(c)
                      for c in docs.columns)))


def first_of_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest key."""
    kept = (near_duplicates.near_duplicate_classes(docs).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       near_duplicates.text_key(F.col("text")).alias("node"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & F.col("node").eqNullSafe(F.col("kept_node"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "node"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    A document that loses nothing keeps its text as it is, line breaks included.
    """
    found = passages.remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (found.where("n_words > n_removed").select("row", text.alias("left"))
            .select(*(F.col("left").alias(c) if c == "text" else F.length("left").cast("long").alias(c)
                      if c == "n_chars" else F.col("row")[c].alias(c) for c in docs.columns)))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a mix of the sources takes, once for each time it takes them."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids (``ids``, packed 32-bit integers) and their number (``n_tokens``).

    Columns of these names are replaced.
    """
    return bpe.encode(docs, vocabulary_path()).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", first_of_duplicates),
    ("repeated passages", without_repeats),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the last stage's table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
